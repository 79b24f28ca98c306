"""The year rules on single title fields."""

import pytest

from reelrank.functions.titles import title_and_year

# Made-up title fields covering each rule's edge cases.
FIELDS = ["Foo (1995)", "Foo(1995)", "Foo (1949) (1995)", "Foo (1995) redux", "Foo (95)", "Foo (abcd)", "Foo",
          "Foo (2006-2007)", "  Padded (1988)  ", "(1995)", "Foo (19xx)"]

EXPECTED = {
    "trailing": {"Foo (1995)": ("Foo", 1995), "Foo(1995)": ("Foo", 1995),
                 "Foo (1949) (1995)": ("Foo (1949)", 1995), "  Padded (1988)  ": ("Padded", 1988)},
    "any_digits": {"Foo (1995)": ("Foo", 1995), "Foo(1995)": ("Foo", 1995),
                   "Foo (1949) (1995)": ("Foo (1949)", 1995), "Foo (95)": ("Foo", 95),
                   "  Padded (1988)  ": ("Padded", 1988)},
    "first": {"Foo (1995)": ("Foo", 1995), "Foo(1995)": ("Foo", 1995), "Foo (1949) (1995)": ("Foo (1949)", 1949),
              "Foo (1995) redux": ("Foo", 1995), "  Padded (1988)  ": ("Padded", 1988)},
    "remove_year": {"Foo (1995)": ("Foo", 1995), "Foo(1995)": ("Foo(1995)", 1995),
                    "Foo (1949) (1995)": ("Foo (1949)", 1995), "Foo (95)": ("Foo", 95),
                    "  Padded (1988)  ": ("  Padded", 1988),
                    # Only " (1995)" with its leading space is deleted, so this title stays whole.
                    "(1995)": ("(1995)", 1995)},
}


@pytest.mark.parametrize("rule", sorted(EXPECTED))
def test_year_rules(spark, rule):
    df = spark.createDataFrame([(f,) for f in FIELDS], "title_year string")
    title, year = title_and_year("title_year", rule)
    got = {r.title_year: (r.title, r.year) for r in df.select("title_year", title.alias("title"),
                                                               year.alias("year")).collect()
           if r.title is not None and r.year is not None}
    assert got == EXPECTED[rule]
