"""Column expressions: date readings, exact rounding, text helpers."""

import datetime as dt

from pyspark.sql import functions as F

from pluvio.functions.dates import day_first, rolled_mdy, strict_mdy
from pluvio.functions.numbers import round_count_share, round_quotient, round_ratio
from pluvio.functions.text import is_header_like, ordinal, split_fields, trim_control


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strict_date_rejects_rollover_and_other_shapes(spark):
    got = one_col(spark, ["1/5/2010", "01/05/2010", "13/1/2010", "2/30/2010", "2010-01-05",
                          " 1/5/2010", "1/5/10", "1/5/2010 00:00", None], strict_mdy)
    assert got == [dt.date(2010, 1, 5), dt.date(2010, 1, 5), None, None, None, None, None, None, None]


def test_rolled_date_rolls_over_and_ignores_trailing_text(spark):
    got = one_col(spark, ["13/1/2010", "2/30/2010", "13/4/2012", "2010-01-05", "1/5/2010 10:00",
                          "0/1/2010", "n/a"], rolled_mdy)
    assert got == [dt.date(2011, 1, 1), dt.date(2010, 3, 2), dt.date(2013, 1, 4), None,
                   dt.date(2010, 1, 5), dt.date(2009, 12, 1), None]


def test_day_first_prefers_day_month(spark):
    got = one_col(spark, ["1/5/2010", "1/13/2010", "2/30/2010", "  3/4/2011 ", "2010-01-05", None],
                  day_first)
    assert got == ["01/05/2010", "13/01/2010", None, "03/04/2011", None, None]


def test_ordinals(spark):
    got = one_col(spark, [1, 2, 3, 4, 11, 12, 13, 21, 22, 23, 111], ordinal, "int")
    assert got == ["1st", "2nd", "3rd", "4th", "11th", "12th", "13th", "21st", "22nd", "23rd", "111th"]


def test_round_ratio_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [("49", 2), ("-49", 2), ("24.5", 1), ("24.4999", 1), ("2.675", 1), ("0", 0)],
        "t string, n long",
    ).select(F.col("t").cast("decimal(18,4)").alias("t"), "n")
    got = [tuple(r) for r in df.select(round_ratio("t", "n", 0), round_ratio("t", "n", 2)).collect()]
    assert got == [(25, 24.5), (-25, -24.5), (25, 24.5), (24, 24.5), (3, 2.68), (None, None)]


def test_round_quotient_and_share(spark):
    df = spark.createDataFrame([("50", "100", 1, 3), ("1", "3", 0, 0), ("0", "0", 2, 2)],
                               "a string, b string, p long, w long").select(
        F.col("a").cast("decimal(18,4)").alias("a"), F.col("b").cast("decimal(18,4)").alias("b"), "p", "w")
    got = [tuple(r) for r in df.select(round_quotient(F.col("a") * 100, "b", 2),
                                       round_count_share("p", "w", 1)).collect()]
    assert got == [(50.0, 33.3), (33.33, 0.0), (None, 100.0)]


def test_split_drops_trailing_empty_fields(spark):
    got = one_col(spark, ["a,b,,", "a,,b", "", ",,"], lambda c: F.size(split_fields(c)))
    assert got == [2, 3, 0, 0]


def test_trim_and_header_test(spark):
    got = one_col(spark, ["\t a,b \r", "x"], trim_control)
    assert got == ["a,b", "x"]
    got = one_col(spark, ["location_id,x", "1,2", "the date", "Temperature"], is_header_like)
    assert got == [True, False, True, False]


def test_scale_settings_size_partitions_from_input():
    from pluvio.session import scale_settings
    small = scale_settings(10 * 1024 * 1024, 16)
    assert small["spark.sql.shuffle.partitions"] == "32"
    big = scale_settings(100 * 1024 ** 4, 8000)
    # 5% of 100 TiB in 128 MiB partitions
    assert int(big["spark.sql.shuffle.partitions"]) == 40960
    assert big["spark.sql.files.maxPartitionBytes"] == str(128 * 1024 * 1024)


def test_strict_readings_do_not_depend_on_parser_policy(spark):
    spark.conf.set("spark.sql.legacy.timeParserPolicy", "LEGACY")
    try:
        got = one_col(spark, ["2/30/2015", "13/1/2010", "1/5/2010"], strict_mdy)
        assert got == [None, None, dt.date(2010, 1, 5)]
        got = one_col(spark, ["2/30/2015", "1/13/2010", "31/2/2010"], day_first)
        assert got == [None, "13/01/2010", None]
    finally:
        spark.conf.unset("spark.sql.legacy.timeParserPolicy")


def test_round_ratio_matches_decimal_rounding_on_random_inputs(spark):
    import random
    from decimal import ROUND_HALF_UP, Decimal

    rng = random.Random(7)
    cases = []
    for _ in range(400):
        n = rng.randint(1, 5000)
        units = rng.randint(-10**9, 10**9)
        if rng.random() < 0.3:
            # a total that lands exactly on a half at 0, 1 or 2 places
            digits = rng.choice([0, 1, 2])
            units = (2 * rng.randint(-10**5, 10**5) + 1) * n * 10**(4 - digits - 1) * 5 // 10
        cases.append((str(Decimal(units) / Decimal(10**4)), n))
    df = spark.createDataFrame(cases, "t string, n long").select(
        F.col("t").cast("decimal(18,4)").alias("t"), "n")
    got = df.select("t", "n", round_ratio("t", "n", 0).alias("r0"), round_ratio("t", "n", 1).alias("r1"),
                    round_ratio("t", "n", 2).alias("r2")).collect()
    for row in got:
        exact = Decimal(row.t) / Decimal(row.n)
        for digits, value in ((0, row.r0), (1, row.r1), (2, row.r2)):
            want = exact.quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP)
            assert Decimal(str(value)) == want, (row.t, row.n, digits, value, want)


def test_rolled_dates_match_a_lenient_java_parser(spark):
    import random

    jvm = spark.sparkContext._jvm
    fmt = jvm.java.text.SimpleDateFormat("M/d/yyyy")
    fmt.setLenient(True)
    fmt.setTimeZone(jvm.java.util.TimeZone.getTimeZone("UTC"))
    out = jvm.java.text.SimpleDateFormat("yyyy-MM-dd")
    out.setTimeZone(jvm.java.util.TimeZone.getTimeZone("UTC"))
    rng = random.Random(11)
    texts = [f"{rng.randint(0, 40)}/{rng.randint(0, 400)}/{rng.randint(1900, 2100)}" for _ in range(300)]
    texts += ["13/4/2012", "2/30/2015", "1/5/2010 10:00", "12/31/1999x"]
    want = [out.format(fmt.parse(t)) for t in texts]
    got = [d.isoformat() for d in one_col(spark, texts, rolled_mdy)]
    assert got == want


def test_day_first_matches_python_strptime(spark):
    import random
    from datetime import datetime

    def python_reading(text):
        for pattern in ("%d/%m/%Y", "%m/%d/%Y"):
            try:
                return datetime.strptime(text.strip(), pattern).strftime("%d/%m/%Y")
            except ValueError:
                pass
        return None

    rng = random.Random(5)
    texts = [f"{rng.randint(0, 35)}/{rng.randint(0, 14)}/{rng.randint(1990, 2030)}" for _ in range(300)]
    texts += [" 07/08/2011 ", "2/29/2012", "29/2/2013", "1/5/2010"]
    assert one_col(spark, texts, day_first) == [python_reading(t) for t in texts]


def test_day_first_takes_odd_texts_under_every_parser_policy(spark):
    texts = ["1/13/2010", "1/13/2010", "31/12/1999", "13/13/2010", "0/5/2010", "5/0/2010", "29/2/1900", "2/29/2000", "\u3000\t1/5/2010\n",
             "1/5/2010 x", "5 x/1/2010", "1/5/10", "/", "", " ", None]
    want = ["13/01/2010", "13/01/2010", "31/12/1999", None, None, None, None, "29/02/2000", "01/05/2010"] + [None] * 7
    try:
        for policy in ("CORRECTED", "LEGACY", "EXCEPTION"):
            spark.conf.set("spark.sql.legacy.timeParserPolicy", policy)
            assert one_col(spark, texts, day_first) == want
    finally:
        spark.conf.unset("spark.sql.legacy.timeParserPolicy")


def test_day_first_parses_a_date_once_and_without_a_pattern(spark):
    """A parser with a pattern raises an exception for every text that it can't read, such as month 13."""
    plan = spark.range(1).select(day_first(F.concat("id", F.lit("/13/2010"))).alias("d"))._jdf.queryExecution().optimizedPlan().toString()
    assert "gettimestamp" not in plan and plan.count("as date)") == 1
