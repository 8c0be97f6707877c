"""Tests for patience alignment and license scanning."""

import itertools
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hemalake.llm import queries
from hemalake.llm.alignment import longest_increasing_subsequence, patience_alignment
from hemalake.llm.license_templates import (
    BSD_2_CLAUSE,
    BSD_THIRD_CLAUSE,
    GNU_NOTICE,
    MIT,
    TEMPLATES,
    Template,
)
from hemalake.llm.licenses import scan_licenses
from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    collect_by_doc_id,
    generate_prose,
    read_document_texts,
)

LICENSE_TEXTS = {
    template.license: template.text
    for template in TEMPLATES
    if not (template.name or template.omitted)
}


def is_rising(pairs) -> bool:
    return all(a < c and b < d for (a, b), (c, d) in itertools.pairwise(pairs))


@settings(deadline=None, database=None)
@given(st.permutations(range(8)))
def test_increasing_subsequence_has_maximum_length(values):
    pairs = list(enumerate(values))
    actual = longest_increasing_subsequence(pairs)
    assert is_rising(actual) and not any(
        map(is_rising, itertools.combinations(pairs, len(actual) + 1))
    )


@settings(deadline=None, database=None)
@given(st.text("abcdefg", max_size=30), st.text("abcdefg", max_size=30))
def test_alignment_pairs_equal_words_in_order_and_covers_identical_input(
    text, template
):
    aligned = patience_alignment(text, template)
    assert is_rising(aligned) and all(
        text[text_idx] == template[template_idx] for text_idx, template_idx in aligned
    )
    assert len(patience_alignment(template, template)) == len(template)


def test_aligns_words_unique_only_within_a_gap():
    text = "the x start the y middle z the end".split()
    template = "start the middle the end".split()
    assert patience_alignment(text, template) == [
        (2, 0),
        (3, 1),
        (5, 2),
        (7, 3),
        (8, 4),
    ]


def test_each_template_matches_only_its_own_license(spark):
    texts = [
        f"😀 {generate_prose(1, 60)} {template.text.strip()} {generate_prose(2, 60)}"
        for template in TEMPLATES
    ]
    actual = collect_by_doc_id(
        scan_licenses(create_documents_df(spark, texts)), "licenses"
    )
    for template, text, (match,) in zip(TEMPLATES, texts, actual, strict=True):
        assert (match.license, match.coverage) == (template.license, 1.0)
        assert text[match.start : match.end] == re.sub(
            r"\W+$", "", template.text.strip()
        )


def test_edits_lower_coverage_and_scattered_words_do_not_match(spark):
    reworded = (
        MIT.replace("any person", "anyone")
        .replace("merge, publish,", "")
        .upper()
        .replace("\n", "\n *")
    )
    expected = {
        reworded: [("MIT", pytest.approx(0.95, abs=0.01))],
        BSD_2_CLAUSE
        + BSD_THIRD_CLAUSE.replace("the copyright holder", "Acme"): [
            ("BSD-3-Clause", pytest.approx(0.97, abs=0.01)),
        ],
        "All rights reserved. " * 3: [("LicenseRef-all-rights-reserved", 1.0)] * 3,
        "Licenced under the MIT Licence. Data: licensed under CC BY-SA 4.0": [
            ("MIT", 0.8),
            ("CC-BY-SA-4.0", 1.0),
        ],
        " ".join(reversed(MIT.split())): [],
        MIT[: MIT.index("and/or sell")]: [],
        f"Released under the {generate_prose(1, 9)} mit {generate_prose(2, 9)} license": [],
        "Released under the Foo License at MIT": [],
    }
    actual = collect_by_doc_id(
        scan_licenses(create_documents_df(spark, list(expected))), "licenses"
    )
    assert [
        [(match.license, match.coverage) for match in matches] for matches in actual
    ] == list(expected.values())


def test_spans_and_coverage_use_full_license_text(spark, tmp_path):
    full_text = f"""{MIT.strip()}
        The software is provided "as is", without warranty of any kind, express or implied, including but not limited
        to the warranties of merchantability, fitness for a particular purpose and noninfringement. In no event shall
        the authors or copyright holders be liable for any claim, damages or other liability, whether in an action of
        contract, tort or otherwise, arising from, out of or in connection with the software or the use or other
        dealings in the software"""
    grant_text = MIT.strip().rstrip(".")
    # The modified warranty clause is synthetic test data.
    texts = [
        full_text,
        grant_text,
        f"{grant_text}. The authors promise to mend every fault within a week.",
    ]
    create_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_by_doc_id(
        queries.license_matches(spark, str(tmp_path)), "spans", "coverage"
    )
    partial_match = (f"MIT:0:{len(grant_text)}", pytest.approx(0.54, abs=0.01))
    assert list(map(tuple, actual)) == [
        (f"MIT:0:{len(full_text)}", 1.0),
        partial_match,
        partial_match,
    ]


def test_rejects_template_missing_required_words(spark):
    with pytest.raises(ValueError, match="required words"):
        scan_licenses(
            create_documents_df(spark, []), [Template("Odd", "absent", "some wording")]
        )


def test_query_matches_substring_search_for_notices(spark, medium_dir):
    notices = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "LicenseRef-all-rights-reserved": "All rights reserved",
        "MIT": "the MIT License",
    }
    expected = [
        ",".join(name for name, notice in notices.items() if notice in text)
        for text in read_document_texts(medium_dir)
    ]
    assert collect_by_doc_id(
        queries.license_matches(spark, medium_dir), "license_ids"
    ) == expected and any(expected)


def count_aligned_words(text: list[str], template: list[str]) -> int:
    """Count aligned words, finding the longest anchor chain by trying every predecessor."""
    shared_words = [word for word in template if word in text]
    unique_words = [
        word for word in shared_words if text.count(word) == template.count(word) == 1
    ]
    chains = [[]]
    for anchor in sorted(
        (text.index(word), template.index(word))
        for word in unique_words or shared_words[:1]
    ):
        candidates = (
            chain for chain in reversed(chains) if not chain or chain[-1][1] < anchor[1]
        )
        chains.append([*max(candidates, key=len), anchor])
    chain = max(reversed(chains), key=len)
    gaps = itertools.pairwise(
        [(-1, -1), *chain, (len(text), len(template))] if chain else []
    )
    return len(chain) + sum(
        count_aligned_words(text[a + 1 : c], template[b + 1 : d])
        for (a, b), (c, d) in gaps
    )


def test_coverage_matches_reference_recursive_alignment(spark):
    template = re.findall("[a-z]+", LICENSE_TEXTS["MIT"].lower())
    texts = []
    for seed in range(60):
        rng = random.Random(seed)
        words = replace_random_words(" ".join(template), seed, seed // 3).split()
        start = rng.randrange(len(words))
        size = rng.randrange(30)
        moved = words[start : start + size]
        rest = words[:start] + words[start + size :]
        insert_at = rng.randrange(len(words))
        texts.append(rest[:insert_at] + moved + rest[insert_at:])
    templates = [Template("MIT", "software", " ".join(template))]
    actual = collect_by_doc_id(
        scan_licenses(
            create_documents_df(spark, list(map(" ".join, texts))), templates
        ),
        "licenses.coverage",
    )
    coverages = [count_aligned_words(text, template) / len(template) for text in texts]
    assert (
        actual == [[coverage] if coverage >= 0.8 else [] for coverage in coverages]
        and 20 < sum(map(bool, actual)) < 60
    )


def test_distinguishes_adjacent_licenses_and_tolerates_long_insertions(spark):
    names = [
        "GPL-2.0",
        "LGPL-2.1",
        "LGPL-2.0",
        "LGPL-3.0",
        "GPL-3.0",
        "Apache-2.0",
        "Apache-2.0",
        "MPL-2.0",
    ]
    mit_parts = LICENSE_TEXTS["MIT"].split("subject to")
    texts = [
        "\n\n".join(map(LICENSE_TEXTS.get, names)),
        f"{mit_parts[0]} {generate_prose(1, 900)} All rights reserved. {generate_prose(2, 900)} subject to {mit_parts[1]}",
        LICENSE_TEXTS["GPL-3.0"].replace(
            "8. Termination.", f"{generate_prose(3, 9000)} 8. Termination."
        ),
        LICENSE_TEXTS["Apache-2.0"].partition("APPENDIX")[0],
    ]
    actual = collect_by_doc_id(
        scan_licenses(create_documents_df(spark, texts)), "licenses"
    )
    assert [
        [(match.license, round(match.full_coverage, 2)) for match in matches]
        for matches in actual
    ] == [
        [(name, 1) for name in names],
        [("MIT", 1), ("LicenseRef-all-rights-reserved", 0)],
        [("GPL-3.0", 1)],
        [("Apache-2.0", 0.89)],
    ]


def test_notices_and_spdx_tags_match_with_zero_full_coverage(spark):
    expected = {
        GNU_NOTICE.format(name="GNU Library General Public License", version=2): [
            "LGPL-2.0"
        ],
        GNU_NOTICE.format(name="GNU Lesser General Public License", version=2): [],
        "released under the MIT License": ["MIT"],
        "// SPDX-License-Identifier: MIT.\nOR else": ["MIT"],
        "/* SPDX-License-Identifier: (GPL-2.0-or-later WITH Linux-syscall-note) OR MIT-0 */": [
            "GPL-2.0",
            "MIT-0",
        ],
    }
    actual = collect_by_doc_id(
        scan_licenses(create_documents_df(spark, list(expected))), "licenses"
    )
    assert [[match.license for match in matches] for matches in actual] == list(
        expected.values()
    )
    assert {
        (match.is_notice, match.full_coverage)
        for matches in actual
        for match in matches
    } == {(True, 0)}


def test_template_ties_break_by_name(spark):
    tied_templates = [Template(name, "granted", MIT) for name in ("Zed", "Abe")]
    assert collect_by_doc_id(
        scan_licenses(create_documents_df(spark, [MIT]), tied_templates),
        "licenses.license",
    ) == [["Abe"]]
