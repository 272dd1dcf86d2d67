"""Tests that set similarity search avoids broadcasts and shuffles few false-positive candidate pairs."""

from random import Random

from clickweave.operators import similarity
from clickweave.storage import folders
from tests import brute_force
from tests.builders import table
from tests.comparison import collect_tuples


def test_avoids_broadcasts_and_compares_few_dissimilar_pairs(
    spark, monkeypatch, capsys
):
    rng = Random(3)
    item_sets = {owner: set(rng.sample(range(60), 10)) for owner in range(100)}
    members_df = table(
        spark,
        "owner int, item int",
        [(owner, item) for owner, items in item_sets.items() for item in items],
    )
    original_store = folders._stored
    original_verify = similarity._verified
    candidate_pairs = []
    monkeypatch.setattr(
        folders,
        "_stored",
        lambda df, folder: df.explain() or original_store(df, folder),
    )
    monkeypatch.setattr(
        similarity,
        "_verified",
        lambda pairs_df, stored_df: candidate_pairs.extend(pairs_df.collect())
        or original_verify(pairs_df, stored_df),
    )
    brute_force.assert_similar_pairs(
        collect_tuples(similarity.find_similar_sets(members_df, 0.25, partners=5)),
        item_sets,
        0.25,
        5,
    )
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans
    assert len(candidate_pairs) < 2 * sum(
        len(item_sets[owner] & item_sets[other]) >= 4
        for owner, other in candidate_pairs
    )
