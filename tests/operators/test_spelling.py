import random
from string import ascii_lowercase

import pytest

from tallyhouse.operators import spelling
from tallyhouse.sources.literal import create_dataframe
from tests.support import assert_same_rows, levenshtein, get_physical_plan

LETTERS = "abcdeé語😀"


def misspell(name, rng):
    for _ in range(rng.randrange(6)):
        pos = rng.randrange(len(name) + 1)
        name = (
            name[:pos]
            + rng.choice(["", "", "x", *LETTERS])
            + name[pos + rng.randrange(2) :]
        )
    return name


def search(spark, names, reference_rows, max_edits=3):
    query_df = create_dataframe(spark, [(name,) for name in names], "name string")
    return spelling.find_nearest_names(
        query_df,
        create_dataframe(spark, reference_rows, "name string, id string"),
        max_edits,
    )


def random_names(count, stem_lengths, seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.choice(stem_lengths))) + " ltd"
        for _ in range(count)
    ]


@pytest.fixture
def lookups(monkeypatch):
    """Record the number of probe rows joined to the candidate blocks at each blocking level."""
    counts, original_visit = [], spelling._visit

    def counting_visit(probe_df, *args):
        counts.append(probe_df.count())
        return original_visit(probe_df, *args)

    monkeypatch.setattr(spelling, "_visit", counting_visit)
    return counts


@pytest.mark.parametrize("max_edits", [1, 3])
def test_nearest_names_in_large_blocks_match_brute_force(spark, monkeypatch, max_edits):
    monkeypatch.setattr(spelling, "_SMALL_GROUP", 6)
    monkeypatch.setattr(spelling, "_SHORT_LIST", 0)
    # Synthetic data: names that differ at many positions, differ at very few, or are shorter than the edit limit.
    rng = random.Random(5)
    templates = ["??", "???", "????????", "?????? ltd", "shop ?", "?? and ??"]
    references = {
        "".join(rng.choice(LETTERS) if char == "?" else char for char in template)
        for template in templates * 50
    }
    references = list(zip(sorted(references), rng.sample(range(1000), len(references))))
    names = sorted({misspell(name, rng) for name, _ in references * 2})

    nearest = (
        (
            name,
            *min((levenshtein(name, candidate), key) for candidate, key in references),
        )
        for name in names
    )
    query_df = create_dataframe(spark, [(name,) for name in names], "name string")
    actual = spelling.find_nearest_names(
        query_df, create_dataframe(spark, references, "name string, id int"), max_edits
    )
    assert_same_rows(actual, [row for row in nearest if row[1] <= max_edits])


def test_lookup_count_does_not_grow_with_more_names_of_the_same_pattern(spark, lookups):
    names = random_names(20, [12], seed=1)
    references = random_names(200, [12], seed=2)
    lookup_totals = []
    for size in (40, 200):
        actual = search(
            spark,
            [*names, references[0][1:]],
            [(name, name) for name in references[:size]],
        )
        assert_same_rows(actual, [(references[0][1:], 1, references[0])])
        lookup_totals.append(sum(lookups))
        lookups.clear()
    assert lookup_totals[0] == lookup_totals[1]


def test_nearest_match_physical_plan_has_no_sort(spark):
    reference_df = create_dataframe(spark, [("acme", 1)], "name string, number bigint")
    assert "Sort" not in get_physical_plan(
        spelling._search.__wrapped__(reference_df.select("name"), reference_df, 3)
    )


def test_handles_null_or_empty_names_and_null_or_duplicate_ids(spark, at_scale):
    # Synthetic data.
    references = [
        (None, "A"),
        ("", "B"),
        ("harbour inn", None),
        ("harbour inc", "A"),
        ("north star", "B"),
    ]
    references += [
        (f"bakery no {char}", key)
        for char, key in zip("abcde", ["é", "a", "M9", "😀", "M10"])
    ]
    names = [
        None,
        "",
        "abc",
        "abcd",
        "harbour ink",
        "north stars",
        "bakery no x",
        "bakery no a",
    ]
    expected = [
        ("", 0, "B"),
        ("abc", 3, "B"),
        ("harbour ink", 1, None),
        ("north stars", 1, "B"),
    ]
    assert_same_rows(
        search(spark, names, references),
        [*expected, ("bakery no x", 1, "M10"), ("bakery no a", 0, "é")],
    )


@pytest.mark.parametrize(("names", "listed"), [([], [("acme", "A")]), (["acme"], [])])
def test_returns_no_matches_when_either_input_is_empty(spark, names, listed):
    assert_same_rows(search(spark, names, listed), [])


def test_adjacent_name_lengths_share_lookups(spark, monkeypatch, lookups):
    monkeypatch.setattr(spelling, "_SMALL_GROUP", 6)
    # Synthetic data: many reference names for each of the seven lengths within the edit limit.
    rng = random.Random(3)
    references = [
        "".join(rng.choices(ascii_lowercase, k=length))
        for length in range(17, 24)
        for _ in range(30)
    ]
    names = {f"?{name[1:]}": name for name in references if len(name) == 20}
    actual = search(spark, names, [(name, name) for name in references])
    assert_same_rows(actual, [(name, 1, key) for name, key in names.items()])
    assert sum(lookups) <= 8 * len(names)


@pytest.mark.parametrize("max_edits", range(5))
def test_nearest_names_match_brute_force_across_lengths(spark, max_edits):
    # Synthetic data: edits push names across the length thresholds at which the initial segments widen.
    rng = random.Random(max_edits)
    references = sorted(
        {"".join(rng.choices(LETTERS, k=length)) for length in [*range(44)] * 2}
    )
    names = sorted({misspell(name, rng) for name in references * 12})

    def find_nearest(name):
        candidates = (
            candidate
            for candidate in references
            if abs(len(name) - len(candidate)) <= max_edits
        )
        return min(
            ((levenshtein(name, candidate), candidate) for candidate in candidates),
            default=(max_edits + 1, None),
        )

    expected = [
        (name, *match)
        for name in names
        if (match := find_nearest(name))[0] <= max_edits
    ]
    assert_same_rows(
        search(spark, names, [(name, name) for name in references], max_edits), expected
    )
