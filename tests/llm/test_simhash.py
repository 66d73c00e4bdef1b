from __future__ import annotations

from itertools import combinations, pairwise
from random import Random

import pytest
import xxhash

from creditloom.llm import jobs, simhash
from creditloom.llm.components import find_connected_components
from creditloom.sources.tables import create_local_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents,
    generate_text,
)


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def linked_sets(fingerprints: set[int], max_distance: int) -> dict[int, set[int]]:
    components = {value: {value} for value in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if ((left ^ right) % 2**64).bit_count() <= max_distance and components[
            left
        ] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(id_, reference_simhash(text)) for id_, text in rows]
    components = linked_sets({bits for _, bits in fingerprints}, 2)

    def get_min_doc_id(fingerprint):
        return min(
            (
                id_
                for id_, bits in fingerprints
                if bits in components[fingerprint] and id_ is not None
            ),
            default=None,
        )

    return [(id_, bits, get_min_doc_id(bits)) for id_, bits in fingerprints]


def test_job_matches_all_pairs_comparison(spark, corpus_dir, corpus_rows):
    expected = [
        (id_, f"{bits:016x}", group_id)
        for id_, bits, group_id in brute_force_duplicate_groups(corpus_rows)
    ]
    assert to_multiset(jobs.group_near_duplicates(spark, corpus_dir)) == to_multiset(
        expected
    )


def test_groups_edge_cases_and_near_duplicates_without_broadcast(spark, as_if_large):
    rows = (
        EDGE_CASE_ROWS
        + [(100 + i, f"{generate_text(1, 600)} edit{i % 20}") for i in range(40)]
        + [(None, generate_text(2, 30))]
    )
    expected = [
        (id_, signed(bits), group_id)
        for id_, bits, group_id in brute_force_duplicate_groups(rows)
    ]
    assert to_multiset(
        simhash.near_duplicate_groups(create_documents(spark, rows))
    ) == to_multiset(expected)


@pytest.mark.parametrize(("distance", "cell_rows"), [(2, 1024), (2, 3), (3, 8)])
def test_edges_preserve_components_in_normal_and_oversized_cells(
    spark, monkeypatch, distance, cell_rows
):
    monkeypatch.setattr(simhash, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(simhash, "SWEEP_ROWS", 100)
    random = Random(distance)
    fingerprints = [random.getrandbits(64) for _ in range(8)]
    for _ in range(500):
        fingerprints.append(
            random.choice(fingerprints)
            ^ sum(1 << bit for bit in random.sample(range(64), random.randint(1, 4)))
        )
    fingerprints = set(map(signed, fingerprints))
    df = create_local_table(
        spark, ({"fingerprint": value} for value in fingerprints), "fingerprint bigint"
    )
    expected = {
        value: min(component)
        for value, component in linked_sets(fingerprints, distance).items()
        if value != min(component)
    }
    assert (
        dict(
            find_connected_components(
                simhash.find_near_duplicate_edges(df, distance)
            ).table.collect()
        )
        == expected
    )


def test_connected_components_map_long_chains_to_min_node(spark):
    shuffled = Random(1).sample(range(1000, 1100), 100)
    edges = [
        {"a": a, "b": b} for chain in (range(300), shuffled) for a, b in pairwise(chain)
    ]
    roots = dict(
        find_connected_components(
            create_local_table(spark, edges, "a bigint, b bigint")
        ).table.collect()
    )
    assert roots == dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        range(1001, 1100), 1000
    )


def test_deduplication_keeps_one_full_row_per_group(odd_docs):
    deduplicated_df = simhash.drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        {row for row in EDGE_CASE_ROWS if row[0] not in (2, 3, None)}
    )


def test_empty_input_returns_no_groups(no_docs):
    assert simhash.near_duplicate_groups(no_docs).collect() == []
    assert simhash.drop_near_duplicates(no_docs).collect() == []
