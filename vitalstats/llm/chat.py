"""Chat formatting with a grammar that reads its own output back.

A user's turn is written ``[INST]text[/INST]``, an assistant's ``<s>text</s>`` and that of any other
role ``<s>[INST]role[/INST]text</s>``. A conversation is first written as it stands and parsed again.
If the turns differ, because a text holds one of the four control strings or an escaped one, those
get a backslash after their first character, which the parser takes away. Everything is built from
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CONTROL = r"(/?s>|/?INST\])"
_TURN = r"(?s)\[INST\].*?\[/INST\]|<s>.*?</s>"


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def _render(turns: Column, escape: bool) -> Column:
    own = _escape if escape else lambda x: x

    def turn(t: Column) -> Column:
        return (F.when(t.role == "user", F.concat(F.lit("[INST]"), own(t.text), F.lit("[/INST]")))
                .when(t.role == "assistant", F.concat(F.lit("<s>"), own(t.text), F.lit("</s>")))
                .otherwise(F.concat(F.lit("<s>[INST]"), own(t.role), F.lit("[/INST]"), own(t.text), F.lit("</s>"))))

    return F.array_join(F.transform(turns, turn), "")


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``."""

    def turn(t: Column) -> Column:
        def rows(role: Column, start: Column | int, tail: int) -> Column:
            text = t.substr(F.lit(start) if isinstance(start, int) else start, F.length(t) - start + 1 - tail)
            return F.struct(_unescape(role).alias("role"), _unescape(text).alias("text"))

        split = F.locate("[/INST]", t, 10)
        return (F.when(t.startswith("[INST]"), rows(F.lit("user"), 7, 7))
                .when(t.startswith("<s>[INST]") & (split > 0), rows(t.substr(F.lit(10), split - 10), split + 7, 4))
                .otherwise(rows(F.lit("assistant"), 4, 4)))

    return F.transform(F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(0)), turn)


def loss_runs(formatted: Column) -> Column:
    """Which characters to learn from: for each turn, how many to ``skip``, to ``learn``, and the ``rest``.

    Those are the characters of the assistant's texts, as they stand in the formatted conversation.
    """

    def run(t: Column) -> Column:
        counts = lambda skip, learn, after: F.struct(*(F.lit(n).cast("int").alias(k) for k, n in (("skip", skip), ("learn", learn), ("rest", after))))
        learnt = t.startswith("<s>") & ~(t.startswith("<s>[INST]") & (F.locate("[/INST]", t, 10) > 0))
        return F.when(learnt, counts(3, F.length(t) - 7, 4)).otherwise(counts(F.length(t), 0, 0))

    return F.transform(F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(0)), run)


def learnt_texts(formatted: Column, runs: Column) -> Column:
    """What stands under the loss mask, without its escapes: a text per turn, empty if none is learnt."""
    turns = F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(0))
    return F.zip_with(turns, runs, lambda t, r: _unescape(t.substr(r["skip"] + 1, r["learn"])))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Write each conversation as one training text and read it back.

    Returns ``conv_id``, ``formatted``, ``escaped`` (whether its texts needed escapes), ``turns`` (as
    parsed from ``formatted``) and ``loss_runs``. Rows of a conversation stand by ``turn``, then role
    and text; repeated rows are repeated turns. A null role or text is an empty one, a null turn
    comes first, and rows with a null conv_id make one conversation. A conversation is one row of
    the result, so it has to fit in a task. Other columns are not read.
    """
    source = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = F.transform(F.array_sort(F.collect_list(source)), lambda t: F.struct(t.role.alias("role"), t.text.alias("text")))
    whole = conversations.groupBy("conv_id").agg(turns.alias("source")).withColumn("plain", _render(F.col("source"), False))
    conflict = parse(F.col("plain")) != F.col("source")
    return (whole.withColumn("escaped", conflict)
            .withColumn("formatted", F.when(F.col("escaped"), _render(F.col("source"), True)).otherwise(F.col("plain")))
            .withColumn("turns", parse(F.col("formatted")))
            .select("conv_id", "formatted", "escaped",
                    F.when(F.col("turns") == F.col("source"), F.col("turns"))
                    .otherwise(F.raise_error(F.lit("a formatted conversation does not read back as its source"))).alias("turns"),
                    loss_runs(F.col("formatted")).alias("loss_runs")))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of what the formatted conversations hold, read back from them.

    ``turns_sha256`` is over role, line feed, text, line feed of each turn; ``loss_sha256`` over the
    texts under the loss mask end to end, whose length is ``loss_chars``.
    """
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    learnt = F.array_join(learnt_texts(F.col("formatted"), F.col("loss_runs")), "")
    return (format_conversations(conversations).withColumn("_learnt", learnt)
            .select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                    F.length("_learnt").cast("bigint").alias("loss_chars"), F.sha2("_learnt", 256).alias("loss_sha256"),
                    F.length("formatted").cast("bigint").alias("formatted_chars"), "escaped"))
