"""Training-data preparation on Spark: token counts, quality rules, chat formatting, language
identification, sharding, near-duplicate removal, benchmark decontamination, source mixing and
binary token files. Nothing outside this subpackage imports it."""
