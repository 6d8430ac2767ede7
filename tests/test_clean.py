import pytest
from pyspark.sql import functions as F

from floranorm.functions.clean import clean_name, squish, strip_qualifiers, strip_question_marks

# Raw names made up for the test, with the kinds of noise recorders type.
CASES = [
    ("  Quercus   robur ", "Quercus robur", "Quercus robur"),
    ("Poa\tannua\n", "Poa annua", "Poa annua"),
    ("Poa\xa0annua", "Poa annua", "Poa annua"),
    ("Quercus cf. robur", "Quercus . robur", "Quercus robur"),
    ("Quercus cf robur", "Quercus robur", "Quercus robur"),
    ("Quercus cf.robur", "Quercus robur", "Quercus robur"),
    ("Rosa aff. canina", "Rosa . canina", "Rosa canina"),
    ("Rosa nr canina", "Rosa canina", "Rosa canina"),
    ("Carex sp.", "Carex .", "Carex"),
    ("Carex spp.", "Carex .", "Carex"),
    ("Carex SP", "Carex", "Carex"),
    ("Carex sp.1", "Carex 1", "Carex 1"),
    ("Carex sp1", "Carex sp1", "Carex sp1"),
    ("Festuca gr. rubra", "Festuca . rubra", "Festuca rubra"),
    ("Festuca rubra group", "Festuca rubra", "Festuca rubra"),
    ("Poa ? annua", "Poa annua", "Poa annua"),
    ("Poa s?p", "Poa sp", "Poa"),
    ("Poa annua (Gr.) L.", "Poa annua (.) L.", "Poa annua (Gr.) L."),
    ("Dryopteris affinis", "Dryopteris affinis", "Dryopteris affinis"),
    ("Poa annua subsp. annua", "Poa annua subsp. annua", "Poa annua subsp. annua"),
    ("Silene Grén.", "Silene Grén.", "Silene Grén."),
    ("Mentha × piperita", "Mentha × piperita", "Mentha × piperita"),
    ("sp.", ".", ""),
    ("?", "", ""),
    ("", "", ""),
    (None, None, None),
]


@pytest.fixture(scope="module")
def cleaned(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, s string")
    rows = df.select("i", clean_name("s").alias("d"), clean_name("s", tidy=True).alias("t")).collect()
    return {r["i"]: (r["d"], r["t"]) for r in rows}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_clean_name(cleaned, i):
    raw, default, tidy = CASES[i]
    assert cleaned[i] == (default, tidy), raw


def test_squish_keeps_zero_width_space(spark):
    df = spark.createDataFrame([(" a​b　 c ",), ("   ",)], "s string")
    assert [r[0] for r in df.select(squish("s")).collect()] == ["a​b c", ""]


def test_strip_functions_change_nothing_else(spark):
    df = spark.createDataFrame([("Rosa  aff. canina?¿",)], "s string")
    row = df.select(strip_qualifiers("s"), strip_question_marks("s")).first()
    assert row[0] == "Rosa  . canina?¿"
    assert row[1] == "Rosa  aff. canina¿"


def test_tidy_is_idempotent(spark):
    # Made-up names that chain qualifier tokens.
    df = spark.createDataFrame([("Quercus cf.sp. robur",), ("x sp.. y",), ("aff.cf.gr",)], "s string")
    once = df.select(clean_name("s", tidy=True).alias("a"))
    twice = once.select("a", clean_name("a", tidy=True).alias("b")).collect()
    assert all(r["a"] == r["b"] for r in twice)
