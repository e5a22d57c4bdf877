"""Body parsing, strict validation and price formatting on made-up inputs."""

import pytest

from lookbook.functions.columns import escape_markup, flag_untradeable, parse_id_array


@pytest.mark.parametrize(
    "body, ids",
    [
        ("[1,2,3]", [1, 2, 3]),
        (" [] ", []),
        ('{"text":"invalid key"}', None),
        ("<html>502 Bad Gateway</html>", None),
        ("[1,2", None),
        ("[1,null]", None),
        ("[1.5]", None),
        ('[1,"a"]', None),
        ("[]x", None),
    ],
)
def test_parse_id_array(spark, body, ids):
    got = spark.createDataFrame([(body,)], "body string").select(parse_id_array("body").alias("ids")).first().ids
    assert got == ids


def test_escape_and_flags(spark):
    df = spark.createDataFrame(
        [("a&amp;<b>\"'", ["AccountBound"]), (None, []), ("plain", None), ("x", ["SoulBindOnUse"])],
        "name string, flags array<string>",
    )
    got = df.select(escape_markup("name").alias("e"), flag_untradeable("flags").alias("n")).collect()
    assert [r.e for r in got] == ["a&amp;amp;&lt;b&gt;&#34;&#39;", None, "plain", "x"]
    assert [r.n for r in got] == [True, False, False, False]
