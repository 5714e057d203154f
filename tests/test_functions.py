"""Scalar cleaning functions and code mapping rules."""

from pyspark.sql import functions as F

from carepath.functions import text as T
from carepath.operators import codes
from carepath.sources.tables import CODE_TREE
from test_timeline import TREE


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_marker_prefix(spark):
    assert _one(spark, T.strip_marker_prefix, ["åKir", "ååKir", "åååKir", "Kir"]) == ["Kir"] * 4


def test_first_token(spark):
    assert _one(spark, T.first_token, ["A000 text", "A000"]) == ["A000", None]


def test_parse_timestamp(spark):
    got = _one(spark, T.parse_timestamp, ["NaT", "-", " 2018-01-03 06:20:19  ", "2018-2-21 23:41:49",
                                          "2018-09-15T07:29:04", "2018-01-14  06:59:49", "2018-02-30 10:00:00",
                                          None])
    assert got[0] is None and got[1] is None and got[3] is None and got[4] is None and got[6] is None
    assert got[2].isoformat() == "2018-01-03T06:20:19"
    assert got[5].isoformat() == "2018-01-14T06:59:49"


def test_age_band_code(spark):
    got = _one(spark, T.age_band_code, ["5 <= x < 10", "95 <= x <= 100", "95 <= x < 100", None])
    assert got == [1, 19, -1, -1]


def test_sex_code(spark):
    assert _one(spark, T.sex_code, ["m", " K ", "F", None]) == [0, 1, None, None]


def test_title_case(spark):
    assert _one(spark, T.title_case, ["injury, poisoning-and x"]) == ["Injury, Poisoning-And X"]
    assert codes.title_case_text("self injury-x") == "Self Injury-X"


def test_code_rules(spark):
    dim = codes.code_dimension(spark.createDataFrame(TREE, CODE_TREE))
    inputs = ["a000", "A00.0", "A007", "C1509", None, "", "-", "nan", "1000", "295.30", "29,5",
              "B59", "U071", "T4N", "X6N", "Y4N", "X", "QQQQQ"]
    df = spark.createDataFrame([(v,) for v in inputs], "raw string")
    out = codes.annotate_codes(df, "raw", dim, "c_", want=("chapter", "block", "block_label"))
    got = {r["raw"]: (r["c_chapter"], r["c_block"], r["c_block_label"]) for r in out.collect()}
    assert got["a000"] == ("Chapter one", "A00-A09", "A00-A09 Block a")
    assert got["C1509"] == ("Chapter two", "C00-C97", "C00-C97 Outer c")
    for m in [None, "", "-", "nan"]:
        assert got[m] == (codes.MISSING_DIAGNOSIS, "Unknown", codes.MISSING_DIAGNOSIS)
    assert got["1000"] == (codes.CHAPTER_NUMBER, "Unknown", codes.LABEL_NUMBER)
    assert got["295.30"] == (codes.CHAPTER_NUMBER, "F00–F99", codes.LABEL_NUMBER)
    assert got["29,5"] == (codes.CHAPTER_NUMBER, "29,5", codes.LABEL_NUMBER)
    assert got["B59"] == (codes.CHAPTER_B59, "A00–B99", codes.LABEL_B59)
    assert got["U071"][0] == codes.CHAPTER_U and got["T4N"][0] == codes.CHAPTER_T
    assert got["X6N"] == (codes.CHAPTER_X, codes.CHAPTER_X, codes.LABEL_X)
    assert got["Y4N"][0] == codes.CHAPTER_VWY
    assert got["X"] == ("X", "X", codes.LABEL_X)
    assert got["QQQQQ"] == ("QQQQ", "QQQQ", "QQQQ")


def test_flatten_hierarchy_outermost_block(spark):
    flat = codes.flatten_hierarchy(spark.createDataFrame(TREE, CODE_TREE))
    got = {r["code"]: (r["depth"], r["chapter"], r["block"]) for r in flat.collect()}
    assert got["C15.0"] == (4, "II", "C00-C97")
    assert got["C15-C26"] == (2, "II", "C00-C97")
    assert got["I"] == (0, "I", None)
