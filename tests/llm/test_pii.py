"""Test PII detection and masking. All names, numbers, addresses and credentials are fictitious."""

from __future__ import annotations

import random
import re
from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from chargemart.llm import jobs, pii
from chargemart.llm.pii_examples import generate_examples
from chargemart.llm.pii_patterns import KINDS, find_pattern_spans
from chargemart.llm.skip_chain import FEATURE_BITS, SkipChainCrf, TokenGraph
from tests.llm.samples import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    sha256,
    read_texts,
    with_conflicting_columns,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FILLER = "The weather stayed mild and the harbour was quiet. " * 40


def find_reference_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, match: str) -> bool:
        digits = re.sub("[^0-9]", "", match)
        if kind == "card":
            luhn_digits = "".join(
                str(int(d) * (1 + n % 2)) for n, d in enumerate(reversed(digits))
            )
            return 13 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
        if kind == "ip":
            return max(map(int, match.split("."))) <= 255
        return kind == "email" or 9 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark, medium) -> SkipChainCrf:
    return pii.bootstrap_tagger(spark.read.parquet(f"{medium}/documents.parquet"))


def mask(spark, tagger, *texts: str) -> list[str]:
    tagged = pii.find_personal_data(
        make_documents_df(spark, enumerate(texts), partitions=1), tagger
    )
    rows = tagged.select("doc_id", pii.mask_spans("text", "spans")).collect()
    return [text.replace(FILLER, "~ ") for _, text in sorted(rows)]


def test_job_matches_reference_spans_and_does_not_flag_clean_texts(spark, large):
    texts = dict(read_texts(large))
    rows = jobs.personal_data(spark, large).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id]
        base_spans = find_reference_spans(text)
        secret_spans = [
            ("secret", *match.span(1))
            for match in re.finditer('token = "(\\w+)"', text, re.I)
        ]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in base_spans) for kind in KINDS
        ]
        assert row.base_sha256 == sha256(
            ",".join("%s:%d:%d" % span for span in base_spans)
        )
        assert row.spans.startswith(",".join("%s:%d:%d" % span for span in base_spans))
        assert all("%s:%d:%d" % span in row.spans for span in secret_spans)
        assert base_spans or "token" in text.lower() or row.spans == ""


def test_optimised_patterns_match_reference_patterns():
    rng = random.Random(1)
    fragments = [
        *"ab@@...-- +()019é😀_",
        "255",
        "256",
        "1.2",
        "4111 1111 1111 1111",
        "x.org",
        "555-0100",
    ]
    for _ in range(30_000):
        text = "".join(rng.choices(fragments, k=rng.randint(1, 20)))
        assert find_pattern_spans(text) == find_reference_spans(text), text


def test_patterns_run_in_linear_time_on_repetitive_input():
    for fragment in ("a", "1", "a@", "1.", "+1", "a.", "@a.b "):
        find_pattern_spans(fragment * 200_000 + " 1@")
    assert find_pattern_spans("0" * 5000 + "1.2.3.4") == [("ip", 0, 5007)]


def test_labels_propagate_to_distant_similar_mentions_within_document_only(
    spark, tagger
):
    with_cue = f"Ilvane waited. {FILLER}We asked Dr. Ilvane Torbeck about it. {FILLER}so TORBECK left"
    without_cue = f"Ilvane waited. {FILLER}so Torbeck left"
    assert mask(spark, tagger, with_cue, without_cue) == [
        "[NAME] waited. ~ We asked Dr. [NAME] about it. ~ so [NAME] left",
        "Ilvane waited. ~ so Torbeck left",
    ]
    linear_chain_tagger = replace(tagger, agreements=np.zeros_like(tagger.agreements))
    assert mask(spark, linear_chain_tagger, with_cue) == [
        "Ilvane waited. ~ We asked Dr. [NAME] about it. ~ so TORBECK left"
    ]


def test_high_precision_and_recall_on_held_out_examples(spark, large, tagger):
    base_texts = [text for _, text in read_texts(large)[-300:]]
    examples = generate_examples(base_texts, count=300, seed=99)
    docs = make_documents_df(spark, [(n, text) for n, (text, _) in enumerate(examples)])
    rows = pii.find_personal_data(docs, tagger).collect()
    actual = {
        (row.doc_id, *span)
        for row in rows
        for span in row.spans
        if span.kind not in KINDS
    }
    expected = {(n, *span) for n, (_, spans) in enumerate(examples) for span in spans}
    assert len(actual & expected) > 0.9 * max(len(actual), len(expected))


def test_name_is_masked_despite_many_mentions_without_cue(spark, tagger):
    [text] = mask(
        spark, tagger, "we met Frau Quorrin and " + "then Quorrin said so, " * 500
    )
    assert text.count("[NAME]") == 501


def test_secrets_and_accounts_are_masked_alongside_pattern_matches(spark, tagger):
    text = "😀 password: hunter22 for username: zorbik7 at zorbik7@example.org"
    text += ", account: 4111111111111111"
    assert mask(
        spark, tagger, text, "Dear Customer, the name of the game is Chess."
    ) == [
        "😀 password: [SECRET] for username: [ACCOUNT] at [EMAIL], account: [CARD]",
        "Dear Customer, the name of the game is Chess.",
    ]


def test_lower_case_values_and_repeats_are_masked(spark, tagger):
    # These credentials and names are made up for the test.
    cases = {
        f"username: zorbik {FILLER}then zorbik logged in": (
            "username: [ACCOUNT] ~ then [ACCOUNT] logged in"
        ),
        f"password: swordfish {FILLER}type swordfish": "password: [SECRET] ~ type [SECRET]",
        f"Dr. Torbeck came. {FILLER}so torbeck left": "Dr. [NAME] came. ~ so [NAME] left",
        "the user zorbik has username: zorbik": "the user [ACCOUNT] has username: [ACCOUNT]",
        "my password is swordfish": "my password is [SECRET]",
    }
    assert mask(spark, tagger, *cases) == list(cases.values())
    clean = [
        "then zorbik ate swordfish",
        "the password is wrong, so the user tried a new login",
    ]
    assert mask(spark, tagger, *clean) == clean
    [text] = mask(
        spark, tagger, "username: zorbik and " + "then zorbik said so, " * 500
    )
    assert text.count("[ACCOUNT]") == 501


def test_multi_part_values_are_fully_masked(spark, tagger):
    # These credentials are made up for the test.
    cases = {
        "api_key = sk-live-9f8a7b6c": "api_key = [SECRET]",
        "api_key = sk-live-9f8a7b6c went live, so use sk-live-9f8a7b6c now": (
            "api_key = [SECRET] went live, so use [SECRET] now"
        ),
        "token: ab-cd-ef-gh.ij-kl/mn-op-q7 expires soon": "token: [SECRET] expires soon",
        "login: ilvane.torbeck. Ask ilvane.torbeck": "login: [ACCOUNT]. Ask [ACCOUNT]",
    }
    assert mask(spark, tagger, *cases) == list(cases.values())


@pytest.mark.parametrize(
    "skips, tolerance", [([[0], [3]], 1e-9), ([[0, 1], [3, 4]], 0.03)]
)
def test_belief_propagation_is_exact_on_tree_and_approximate_on_loopy_graph(
    skips, tolerance
):
    rng = np.random.default_rng(1)
    chain = np.array([[0, 1, 3], [1, 2, 4]])
    graph = TokenGraph(
        np.arange(5)[None], np.ones(5), np.ones(5, bool), [chain, np.array(skips)]
    )
    crf = SkipChainCrf(
        rng.normal(size=(3, 2**FEATURE_BITS)), rng.normal(size=(3, 3)), np.ones(1)
    )
    labellings = np.array(list(product(range(3), repeat=5)))
    agreements = (labellings[:, skips[0]] == labellings[:, skips[1]]).sum(axis=1)
    potentials = np.exp(
        crf.weights[labellings, np.arange(5)].sum(axis=1)
        + crf.transitions[labellings[:, chain[0]], labellings[:, chain[1]]].sum(axis=1)
        + agreements
    )
    exact_marginals = (
        np.array([potentials @ (labellings == label) for label in range(3)])
        / potentials.sum()
    )
    assert crf.marginals(graph) == pytest.approx(exact_marginals, abs=tolerance)
    [gradient] = crf.gradients(graph, labellings[0])[2]
    assert gradient == pytest.approx(
        agreements[0] - potentials @ agreements / potentials.sum(), abs=2 * tolerance
    )


def test_handles_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), (200, "mail a@example.org or Mr. Quorrin")]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    actual = pii.find_personal_data(docs, pii.bootstrap_tagger(docs)).select(
        "doc_id", "spans"
    )
    expected = [(doc_id, []) for doc_id, _ in make_edge_case_rows()]
    assert to_multiset(actual) == to_multiset(
        [*expected, (200, [("email", 5, 18), ("name", 26, 33)])]
    )


def test_empty_input_returns_no_rows(spark):
    docs = make_documents_df(spark, [])
    assert pii.find_personal_data(docs, pii.bootstrap_tagger(docs)).collect() == []
