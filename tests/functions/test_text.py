import pytest
from pyspark.sql.functions import col, lit

from tests.support.results import collect_as_dict, frame, collect_rows
from tillhouse.functions.text import equals_ignore_case, default_if_blank


@pytest.mark.parametrize(
    ("code", "expected"),
    [("Uae", ["UAE", "uAe"]), ("k1", ["K1"]), ("EMIRATES", ["Emirates"])],
)
def test_code_matching_ignores_case_but_not_whitespace(spark, code, expected):
    codes = frame(
        spark,
        "code string",
        [(text,) for text in ("UAE", "uAe", " UAE", "K1", "Emirates", "", None)],
    )
    assert [
        text for (text,) in collect_rows(codes.filter(equals_ignore_case("code", code)))
    ] == expected


def test_default_replaces_only_blank_text(spark):
    expected = {
        " Mall ": " Mall ",
        "   ": "other",
        "": "other",
        None: "other",
        "\t": "\t",
    }
    names = frame(spark, "name string", [(name,) for name in expected])
    assert (
        collect_as_dict(
            names.withColumn("shown", default_if_blank(col("name"), lit("other"))),
            "name",
            "shown",
        )
        == expected
    )
