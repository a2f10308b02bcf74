-- First-letter categories with proper column names.
SELECT diag_1_letter, condition_catergory AS condition_category FROM first_letter_categories
