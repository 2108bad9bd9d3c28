"""Tests for jobs whose output is validated against tolerances and invariants rather than exact values."""

import os
from collections import Counter

import pytest

from siftwell.plans.index_contents import (
    approx_field_cardinality,
    approx_frequent_words,
    nested_child_documents,
)
from siftwell.plans.tagging import suggest_tags
from tests.brute_force import basics as b
from tests.brute_force.contents import group_token_lists
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def with_large_vocabulary(odd, make_tables):
    """Extend the edge-case objects with a tenant whose distinct word count exceeds the sketch capacity."""
    texts = (
        " ".join(
            [f"w{n}x{k}" for k in range(990)]
            + ["above"] * 5
            + ["below"] * 3
            + ["w", "x"]
        )
        for n in range(60)
    )
    high_cardinality_objects = [
        {"docid": n, "tenant": "wordy", "id": str(n), "properties": {"text": text}}
        for n, text in enumerate(texts)
    ]
    return make_tables(indexed_objects=odd.indexed_objects + high_cardinality_objects)


def test_field_cardinality_is_within_five_percent(spark, with_large_vocabulary):
    expected = group_token_lists(with_large_vocabulary.indexed_objects)
    rows = collect_rows(approx_field_cardinality(spark, with_large_vocabulary.path))
    assert_same_rows(
        [row[:3] for row in rows],
        [(*group, len(token_lists)) for group, token_lists in expected.items()],
    )
    for tenant, field, _, estimate in rows:
        exact = len(set().union(*expected[tenant, field]))
        assert estimate >= 1 and abs(estimate - exact) <= max(2, 0.05 * exact)


def test_frequent_words_are_complete_and_within_tolerance(spark, with_large_vocabulary):
    rows_by_tenant = b.group_by(
        collect_rows(approx_frequent_words(spark, with_large_vocabulary.path)),
        lambda row: row[0],
    )
    for tenant, objects in with_large_vocabulary.by_tenant.items():
        counts = Counter(word for o in objects for text in b.texts(o) for word in text)
        assert {row[1] for row in rows_by_tenant[tenant]} >= {
            word for word, n in counts.most_common(200) if n * 200 >= counts.total()
        }
        for _, term, estimate, total in rows_by_tenant[tenant]:
            assert total == counts.total() and counts[term] >= 0.004 * total
            assert abs(estimate - counts[term]) <= 0.001 * total
    assert [row[1] for row in rows_by_tenant["wordy"]] == ["above"]


def test_child_documents_have_unique_ids(spark, odd):
    rows = collect_rows(nested_child_documents(spark, odd.path))
    expected = [
        (
            *b.key(o),
            position,
            o["type"],
            o["name"],
            child["name"],
            b.value(child, b.TEXT),
            b.value(child, "properties.number"),
        )
        for o in odd.indexed_objects
        for position, child in b.children(o)
    ]
    assert_same_rows([row[:3] + row[4:] for row in rows], expected)
    assert len(
        {row[3] for row in rows} - {None} - {o["id"] for o in odd.indexed_objects}
    ) == len(rows)


def checked_suggestions(spark, tables):
    """Validate suggestions and map each new post's key to its suggested tag and its tenant's most frequent tag."""
    tag_counts = {
        t: Counter(
            tag for o in objects if o["type"] == "post" for tag in set(b.tags(o))
        )
        for t, objects in tables.by_tenant.items()
    }
    new_post_keys = [
        key
        for key, o in tables.changed_index.items()
        if o["type"] == "post" and key not in tables.index
    ]
    rows = collect_rows(suggest_tags(spark, tables.path))
    assert sorted(row[:2] for row in rows) == sorted(new_post_keys)
    for tenant, _, tag, confidence in rows:
        if tag_counts.get(tenant):
            assert tag in tag_counts[tenant] and 0 <= confidence <= 1
        else:
            assert (tag, confidence) == (None, None)
    most_frequent_tags = {
        tenant: min(counts, key=lambda tag: (-counts[tag], tag), default=None)
        for tenant, counts in tag_counts.items()
    }
    return {row[:2]: (row[2], most_frequent_tags.get(row[0])) for row in rows}


def test_suggestions_outperform_most_frequent_tag_baseline_on_unseen_posts(spark):
    tables = b.Tables(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    eval_rows = [
        (b.tags(tables.last_changes[key]), *tags)
        for key, tags in checked_suggestions(spark, tables).items()
    ]
    gains = [
        (suggested in true_tags) - (baseline in true_tags)
        for true_tags, suggested, baseline in eval_rows
        if true_tags
    ]
    assert len(gains) >= 300 and sum(gains) / len(gains) >= 0.4


def test_suggestions_do_not_leak_labels_from_new_posts(spark, odd, make_tables):
    untagged = make_tables(
        indexed_objects=odd.indexed_objects,
        object_changes=[{**c, "tags": None} for c in odd.object_changes],
    )
    assert checked_suggestions(spark, odd) == checked_suggestions(spark, untagged)
