"""Test benchmark leak detection against a brute-force comparison of every window with every benchmark item."""

import random
import re
from collections import Counter

import pytest

from gesso.llm import queries
from gesso.llm.decontamination import (
    MatchSettings,
    drop_contaminated,
    find_leaks,
    join_within_radius,
)
from tests.llm.corpus import (
    documents,
    extract_ids_and_texts,
    make_edge_case_documents,
    generate_text,
    read_parquet_rows,
    to_sorted_tuples,
)

LONG_BENCHMARK_ITEM = generate_text(1, 120)
BENCHMARK_ITEMS = [
    (1, LONG_BENCHMARK_ITEM),
    (2, generate_text(2, 14)),
    (3, "Who wrote Hamlet?"),
    (4, "la " * 20 + "fin"),
    (5, generate_text(2, 14)),
]
BENCHMARK_ITEMS += [
    (5, generate_text(2, 14)),
    (None, generate_text(6, 30)),
    (7, None),
    (8, "?!"),
]
CONTAMINATED_DOCS = [
    (1, f"{generate_text(11, 200)} {LONG_BENCHMARK_ITEM} {generate_text(12, 90)}"),
    (2, "😀 " + LONG_BENCHMARK_ITEM.upper().replace(" ", ",\n")),
    (
        3,
        f"{generate_text(13, 9)} "
        + " ".join(
            "changed" if n in (30, 80) else w
            for n, w in enumerate(LONG_BENCHMARK_ITEM.split())
        ),
    ),
    (4, generate_text(2, 14)),
    (5, "Quiz: “who wrote HAMLET” and who wrote Hamlet"),
    (6, "la " * 90),
    (None, f"{generate_text(14, 20_000)} {generate_text(6, 30)}"),
    (906, generate_text(6, 30)),
    (906, generate_text(6, 30)),
]
CLEAN_DOCS = [
    (20, " ".join(LONG_BENCHMARK_ITEM.split()[:70]) + " " + generate_text(15, 100)),
    (21, " ".join(reversed(LONG_BENCHMARK_ITEM.split()))),
    (22, "la " * 8 + generate_text(16, 40)),
    (23, "Tell me who wrote"),
    (24, "Hamlet is a play"),
    *make_edge_case_documents(),
]


def brute_force_contamination(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    def build_shingles(words: list[str], size: int) -> list[tuple]:
        return [
            tuple(words[start : start + size]) for start in range(len(words) - size + 1)
        ]

    leaks = []
    for doc_id, text in set(rows):
        word_matches = list(re.finditer(r"[^\W_]+", text or ""))
        doc_words = [match[0].lower() for match in word_matches]
        shingles_by_size = {size: build_shingles(doc_words, size) for size in (3, 5)}
        for item_id, item in set(items):
            if not (item_words := re.findall(r"[^\W_]+", (item or "").lower())):
                continue
            item_shingles, doc_shingles = (
                Counter(build_shingles(item_words, min(5, len(item_words)))),
                shingles_by_size[min(5, len(item_words))],
            )
            if item_shingles.keys().isdisjoint(doc_shingles):
                continue
            length = min(len(item_words), len(word_matches))
            windows = [
                Counter(doc_shingles[start : start + item_shingles.total()])
                for start in range(len(word_matches) - length + 1)
            ]
            scores = [
                (window & item_shingles).total() / (window | item_shingles).total()
                for window in windows
            ]
            if max(scores, default=0) >= 0.8:
                start = scores.index(max(scores))
                leaks.append(
                    (
                        doc_id,
                        item_id,
                        max(scores),
                        word_matches[start].start(),
                        word_matches[start + length - 1].end(),
                    )
                )
    return to_sorted_tuples(leaks)


def test_leaks_match_brute_force(spark):
    leaks = (
        find_leaks(
            documents(spark, CONTAMINATED_DOCS + CLEAN_DOCS),
            documents(spark, BENCHMARK_ITEMS, "item_id"),
        )
        .drop("document")
        .collect()
    )
    assert to_sorted_tuples(leaks) == brute_force_contamination(
        CONTAMINATED_DOCS + CLEAN_DOCS, BENCHMARK_ITEMS
    )
    assert {row.doc_id for row in leaks} == {doc_id for doc_id, _ in CONTAMINATED_DOCS}


def test_document_shorter_than_item_is_compared_as_single_window(spark):
    words = generate_text(3, 50).split()
    items = [(1, " ".join(words)), (2, " ".join(words[:49]))]
    variants = [
        words[:49],
        words[3:],
        words[:40],
        words[:39],
        [*words[:47], "changed"],
        words[:3],
        words[:0:-1],
    ]
    rows = [(doc_id, " ".join(variant)) for doc_id, variant in enumerate(variants)]
    leaks = (
        find_leaks(documents(spark, rows), documents(spark, items, "item_id"))
        .drop("document")
        .collect()
    )
    assert to_sorted_tuples(leaks) == brute_force_contamination(rows, items)
    similarities = {(row.doc_id, row.item_id): row.similarity for row in leaks}
    assert (similarities[0, 1], similarities[2, 2], similarities[4, 1]) == (
        45 / 46,
        0.8,
        43 / 47,
    )
    assert {row.doc_id for row in leaks} == {0, 1, 2, 4}


def test_only_contaminated_rows_are_dropped(spark):
    clean_df = drop_contaminated(
        documents(spark, CONTAMINATED_DOCS + CLEAN_DOCS),
        documents(spark, BENCHMARK_ITEMS, "item_id"),
    )
    assert extract_ids_and_texts(clean_df) == to_sorted_tuples(CLEAN_DOCS)


@pytest.mark.parametrize(
    "settings", [MatchSettings(), MatchSettings(radius=3, blocks=4)]
)
def test_block_join_returns_each_pair_within_hamming_radius_once(spark, settings):
    rng = random.Random(0)
    item_fingerprints = [rng.getrandbits(64) for _ in range(5)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), settings.radius + n % 3 - 1))
        for n in range(600)
    ]
    window_fingerprints = {rng.choice(item_fingerprints) ^ mask for mask in flip_masks}

    def create_fingerprint_df(values):
        return spark.createDataFrame(
            [(9, v - (v >> 63 << 64)) for v in values], "n_words int, fingerprint long"
        )

    pairs = join_within_radius(
        create_fingerprint_df(window_fingerprints),
        create_fingerprint_df(item_fingerprints),
        settings,
    ).collect()
    expected = [
        (window, item)
        for window in window_fingerprints
        for item in item_fingerprints
        if (window ^ item).bit_count() <= settings.radius
    ]
    assert sorted(
        (row.fingerprint % 2**64, row.item_print % 2**64) for row in pairs
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("rows", "items"), [([], BENCHMARK_ITEMS), (CONTAMINATED_DOCS[:2], [])]
)
def test_drops_no_rows_when_either_input_is_empty(spark, rows, items):
    clean_df = drop_contaminated(
        documents(spark, rows), documents(spark, items, "item_id")
    )
    assert extract_ids_and_texts(clean_df) == to_sorted_tuples(rows)


def test_query_matches_brute_force(spark, sample_folder):
    rows = read_parquet_rows(sample_folder, "documents", "doc_id", "text")
    leaks = brute_force_contamination(
        rows, read_parquet_rows(sample_folder, "benchmark", "item_id", "text")
    )
    result = queries.benchmark_leaks(spark, sample_folder).collect()
    assert len(result) == len(rows) and all(
        row.contaminated == bool(row.item_ids) for row in result
    )
    assert leaks and {
        (row.doc_id, item_id) for row in result for item_id in row.item_ids
    } == {leak[:2] for leak in leaks}
