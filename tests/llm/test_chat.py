"""Formatted conversations read back as their source, whatever their texts hold."""

from __future__ import annotations

import hashlib
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vitalstats.llm.chat import conversation_digests, format_conversations

#: Made-up turns from pieces of the template's own marks.
PIECES = st.lists(st.sampled_from(["<s>", "</s>", "[INST]", "[/INST]", "\\", "<", "[", "/", "s>", "INST]", "\n", "é", "ok", " "]), max_size=8).map("".join)
ROLES = st.sampled_from(["user", "assistant", "system", "", "[INST]user", None])


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.tuples(ROLES, st.one_of(st.none(), PIECES)), min_size=1, max_size=4), min_size=20, max_size=40))
def test_round_trip(spark, conversations):
    rows = [(c, t, role, text) for c, turns in enumerate(conversations) for t, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    for r in format_conversations(table).collect():
        source = [(role or "", text or "") for role, text in conversations[r.conv_id]]
        assert [(t.role, t.text) for t in r.turns] == source
        at, learnt = 0, []
        for run in r.loss_runs:
            learnt.append(r.formatted[at + run.skip:at + run.skip + run.learn])
            at += run.skip + run.learn + run.rest
        assert at == len(r.formatted)
        plain = re.sub(r"([<\[])\\(\\*)(/?s>|/?INST\])", r"\1\2\3", "\0".join(x for x in learnt if x))
        assert plain == "\0".join(text for role, text in source if role == "assistant" and text)
    for r in conversation_digests(table).collect():
        source = [(role or "", text or "") for role, text in conversations[r.conv_id]]
        said = "".join(f"{role}\n{text}\n" for role, text in source)
        learnt = "".join(text for role, text in source if role == "assistant")
        assert (r.n_turns, r.loss_chars) == (len(source), len(learnt))
        assert [r.turns_sha256, r.loss_sha256] == [hashlib.sha256(x.encode()).hexdigest() for x in (said, learnt)]
