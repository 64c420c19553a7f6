import math
import random

from tallyhouse.llm.license_templates import LicenseTemplate, standard_templates
from tallyhouse.llm.licenses import (
    MAX_FALSE_NEGATIVE_RATE,
    required_band_count,
    scan_licenses,
)
from tests.llm.corpora import random_words, documents, apply_random_edits
from tests.support import collect_rows


def get_detected_licenses(spark, texts, **kwargs):
    licenses_by_doc = dict(
        collect_rows(
            scan_licenses(documents(spark, enumerate(texts)), **kwargs),
            "doc_id",
            "licenses",
        )
    )
    return [licenses_by_doc[doc_id] for doc_id in range(len(texts))]


def contains(words, template):
    shingles = list(zip(words, words[1:], words[2:]))
    template_shingles = set(zip(template, template[1:], template[2:]))
    window_size = math.ceil(1.25 * (len(template) - 2))
    return any(
        len(template_shingles.intersection(shingles[i : i + window_size]))
        >= 0.8 * len(template_shingles)
        for i in range(len(shingles))
    )


def test_detection_matches_brute_force_sliding_window_search(spark):
    rng = random.Random(4)
    templates = {
        f"L{length:03}": random_words(rng, length)
        for length in (3, 4, 7, 12, 19, 33, 60, 150)
    }
    texts = [
        random_words(rng, rng.randrange(70))
        + apply_random_edits(rng, words, rng.randrange(2 + len(words) // 7), ["x"])
        + random_words(rng, rng.randrange(3))
        for words in list(templates.values()) * 40
    ]
    expected = [
        [name for name, template in templates.items() if contains(words, template)]
        for words in texts
    ]
    assert 100 < sum(map(bool, expected)) < 280
    custom_templates = [
        LicenseTemplate(name, " ".join(words)) for name, words in templates.items()
    ]
    assert (
        get_detected_licenses(
            spark, list(map(" ".join, texts)), templates=custom_templates
        )
        == expected
    )


def test_each_standard_template_matches_only_its_own_license(spark):
    templates = standard_templates()
    texts = [
        f"Some words before it.\n{template.text}\nAnd some after."
        for template in templates
    ]
    assert get_detected_licenses(spark, texts) == [
        [template.license] for template in templates
    ]


def test_notices_are_ordered_by_position_and_include_matched_text(spark):
    text = (
        "x " * 300_000
        + "# Released UNDER the\n# MIT license. Photos: CC BY-NC 4.0; all rights reserved"
    )
    ((notices,),) = collect_rows(
        scan_licenses(documents(spark, [(1, text)])), "notices"
    )
    assert [
        (notice["license"], notice["first_word"], notice["wording"])
        for notice in notices
    ] == [
        ("MIT", 300_001, "UNDER the\n# MIT license"),
        ("CC-BY-NC-4.0", 300_006, "CC BY-NC 4.0"),
        ("All-rights-reserved", 300_011, "all rights reserved"),
    ]


def test_no_notice_spans_two_documents(spark):
    docs = (
        documents(
            spark,
            enumerate(["all rights", None, "", "reserved under the", "MIT License"]),
        )
        .coalesce(1)
        .sort("doc_id")
    )
    assert collect_rows(scan_licenses(docs), "licenses") == [([],)] * 5


def test_band_count_is_minimal_for_max_false_negative_rate():
    assert (
        (1 - 0.2**2) ** required_band_count(0.2)
        <= MAX_FALSE_NEGATIVE_RATE
        < (1 - 0.2**2) ** (required_band_count(0.2) - 1)
    )
