from floranorm.functions.grading import classify_by_confidence, classify_by_score, normalize_score, percent_label


def test_classify_by_score(spark):
    rows = [
        (None, "Accepted", "A", "unresolved_no_match"),
        (0.79, "Accepted", "A", "unresolved_low_score"),
        (0.8, "Accepted", "A", "accepted_or_direct"),
        (0.8, "Synonym", "A", "synonym_to_accepted"),
        (0.9, "Synonym", None, "fuzzy_auto"),
        (0.89, "Synonym", None, "fuzzy_needs_review"),
        (1.0, None, None, "fuzzy_auto"),
        (0.85, "ACCEPTED", "A", "fuzzy_needs_review"),
        (0.85, "Synonym", "", "synonym_to_accepted"),
    ]
    df = spark.createDataFrame(rows, "s double, st string, a string, want string")
    got = df.select(classify_by_score("s", "st", "a").alias("g"), "want").collect()
    assert [r["g"] for r in got] == [r["want"] for r in got]


def test_classify_by_confidence_and_normalize(spark):
    rows = [
        (None, 95, "no_match", 0.95),
        ("NONE", 100, "no_match", None),
        ("FUZZY", 69, "low_score", 0.69),
        ("FUZZY", 70, "review", 0.7),
        ("FUZZY", 89, "review", 0.89),
        ("EXACT", 90, "auto", 0.9),
        ("HIGHERRANK", 95, "auto", None),
        ("EXACT", None, "review", None),
    ]
    df = spark.createDataFrame(rows, "k string, c int, want string, norm double")
    got = df.select(
        classify_by_confidence("k", "c").alias("g"), normalize_score("c", "k").alias("n"), "want", "norm"
    ).collect()
    assert [r["g"] for r in got] == [r["want"] for r in got]
    assert [r["n"] for r in got] == [r["norm"] for r in got]


def test_percent_label(spark):
    df = spark.createDataFrame([(2 / 15,), (0.2,), (0.0625,), (1.0,), (0.0,), (None,)], "x double")
    got = [r[0] for r in df.select(percent_label("x")).collect()]
    assert got == ["13.3%", "20%", "6.2%", "100%", "0%", None]
