"""Case- and accent-insensitive matching and search terms."""

from careops.functions.text import contains_pattern, fold_text, folded_contains, folded_equals
from careops.operators import directory
from tests.helpers import tables


def test_fold_text():
    assert fold_text("Élan ÇA ß") == "elan ca ß"


def test_greek_accents_do_not_count(spark):
    df = spark.createDataFrame([("Ήρα",), ("ΗΡΑ",), ("ήρα",), ("Ηρω",)], "s string")
    assert [r[0] for r in df.select(folded_equals("s", "Ηρα")).collect()] == [True, True, True, False]
    df = spark.createDataFrame([("Νίκος",), ("ΝΙΚΟΣ",), ("ᾨδὴ",)], "s string")
    assert [r[0] for r in df.select(folded_contains("s", "ικοσ")).collect()] == [True, True, False]
    assert fold_text("ᾨδὴ") == "ωδη" and fold_text("йод") == "йод"


def test_contains_pattern():
    assert contains_pattern("  ") is None
    assert contains_pattern(" Ven ") == "%ven%"
    assert contains_pattern("a\\%b") == "%a\\%b%"
    assert contains_pattern("a\\xb") == "%axb%"
    assert contains_pattern("ab\\") == "%ab\\\\%"


def test_search_patients_ignores_case_and_accents(spark):
    # Names made up for the test.
    t = tables(spark, patient=[(1, "Élan Ruiz", None, None, None, None, None),
                               (2, "Bob ELA", None, None, None, None, None),
                               (3, "Xavier", None, None, None, None, None),
                               (4, None, None, None, None, None, None),
                               (5, "50% Off", None, None, None, None, None)])
    ids = lambda term: [r[0] for r in directory.search_patients(t, term).collect()]
    assert ids("ela") == [2, 1]
    assert ids("ÉLA") == [2, 1]
    assert ids("   ") == []
    assert ids("e_a") == [2, 1]
    assert ids("0\\%") == [5]
    assert ids("x%r") == [3]


def test_folded_comparisons(spark):
    df = spark.createDataFrame([("Paid",), (" paid",), ("PÀID",), (None,)], "s string")
    got = [r[0] for r in df.select(folded_equals("s", "paid")).collect()]
    assert got == [True, False, True, None]
    assert [r[0] for r in df.select(folded_contains("s", "AI")).collect()] == [True, True, True, None]
