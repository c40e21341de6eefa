"""Lines are looked up without moving the texts."""

from __future__ import annotations

import numpy as np

from retailstar.llm import line_templates
from retailstar.llm.common import hash_bits, may_hold
from tests.test_plans import plan_text


def test_filter_knows_every_hash(spark):
    hashes = np.random.default_rng(1).integers(0, 1 << 64, 2000, np.uint64)
    bits = hash_bits(spark.createDataFrame([(int(x),) for x in hashes[:1000].view(np.int64)], "hash long"))
    assert all(may_hold(bits, int(x)) for x in hashes[:1000])
    assert sum(may_hold(bits, int(x)) for x in hashes[1000:]) < 10


def test_words_are_read_without_moving_texts(spark):
    """The texts are made up for the test."""
    lines = ["Posted by Ann in the garden", "see also page 12", ""]
    docs = spark.createDataFrame([(i, "\n".join([*lines, f"only here {i} w{i}"])) for i in range(8)], "id long, text string").repartition(4)
    keys = [line_templates.line_key(line_templates._words(line)) for line in lines[:2]]
    wanted = spark.createDataFrame([(int(np.uint64(key).view(np.int64)),) for key in keys], "key long")
    found = line_templates._words_of(docs, wanted)
    assert sorted(len(row.words) for row in found.join(wanted, "key").collect()) == [4, 6]
    after = plan_text(found).split("MapInArrow", 1)[0]
    assert "Exchange" in after and "text" not in after
    assert "Join" not in plan_text(found)
