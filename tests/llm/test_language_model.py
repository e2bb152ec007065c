import random
from pathlib import Path

import numpy as np
import pytest
from pyarrow import fs

from hopweave.llm import hash_arrays
from hopweave.llm.arrays import hash_range_index
from hopweave.llm.language_model import load_language_model, train_language_model
from tests.llm import brute_force
from tests.llm.corpora import by_id, make_numbered_documents


def generate_markov_texts(seed, n_texts):
    """Generate texts from a second-order Markov chain over words."""
    rng, texts = random.Random(seed), []
    for _ in range(n_texts):
        words = [0, 0]
        for _ in range(rng.randint(0, 60)):
            use_context = rng.random() < 0.6
            words.append(
                (words[-1] + 2 * words[-2]) % 11
                if use_context
                else int(rng.paretovariate(0.7))
            )
        texts.append(" ".join(f"W{word}" for word in words[2:]))
    return texts


TRAINING = generate_markov_texts(0, 300)
HELD_OUT = generate_markov_texts(1, 40)


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_match_reference_kneser_ney_model(
    spark, tmp_path, as_on_a_cluster, order
):
    model = train_language_model(
        make_numbered_documents(spark, TRAINING), str(tmp_path), order
    )
    texts = [*TRAINING[:20], *HELD_OUT, None, "", "never seen at all"]
    reference = brute_force.KneserNey(TRAINING, order)
    actual = by_id(model.score(make_numbered_documents(spark, texts)), "lm")
    assert [row.score for row in actual] == pytest.approx(
        [reference.score(text) for text in texts]
    )
    assert model.orders[-1].discounts() == pytest.approx(reference.discounts[order])


def test_reference_model_probabilities_sum_to_one():
    model = brute_force.KneserNey(TRAINING, 3)
    for context in [
        (model.START, model.START),
        ("w1", "w1"),
        ("new", "w2"),
        ("new", "new"),
    ]:
        assert sum(
            model.probability((*context, token)) for token in [*model.unigrams, "new"]
        ) == pytest.approx(1)


def test_reloaded_model_prefers_held_out_text_to_shuffled_text(spark, tmp_path):
    train_language_model(
        make_numbered_documents(spark, ["an older model"]), str(tmp_path), 2
    )
    train_language_model(make_numbered_documents(spark, TRAINING), str(tmp_path))
    words = " ".join(HELD_OUT).split()
    texts = [" ".join(words), " ".join(random.Random(0).sample(words, len(words)))]
    original, shuffled = by_id(
        load_language_model(spark, str(tmp_path)).score(
            make_numbered_documents(spark, texts)
        ),
        "lm",
    )
    assert original.unigram_score == pytest.approx(shuffled.unigram_score)
    assert (
        original.score > original.unigram_score
        and 2 * original.perplexity < shuffled.perplexity
    )


@pytest.mark.parametrize("n_entries", [1, 17, 50_000])
@pytest.mark.parametrize("key_type", [np.uint32, np.uint64])
def test_hash_table_returns_stored_counts_and_zeros_for_missing_keys(
    tmp_path, n_entries, key_type
):
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 2**64, n_entries + 1000, np.uint64)
    counts = np.array(
        [rng.integers(1, 4, n_entries), rng.integers(0, 2**40, n_entries)]
    )
    filename = hash_arrays.write_shard(
        str(tmp_path), hashes[:n_entries], counts, key_type
    )
    actual = hash_arrays.HashTable({0: f"{tmp_path}/{filename}"}, 1, 2).find(hashes)
    assert (actual[:n_entries] == counts.T).all() and not actual[n_entries:].any()


@pytest.mark.skipif(
    not Path("/proc/self/maps").exists(),
    reason="needs the list of a process's mappings",
)
def test_hash_table_limits_memory_mapped_shards(tmp_path, monkeypatch):
    monkeypatch.setattr(hash_arrays, "_MAX_MAPPED_SHARDS", 3)
    hashes = np.random.default_rng(1).integers(0, 2**64, 2000, np.uint64)
    counts = np.arange(2000)[None]
    locations = {}
    for shard in range(20):
        in_shard = hash_range_index(hashes, 20) == shard
        locations[shard] = (
            f"{tmp_path}/{hash_arrays.write_shard(str(tmp_path), hashes[in_shard], counts[:, in_shard], np.uint64)}"
        )
    table = hash_arrays.HashTable(locations, 20, 1)
    for _ in range(2):
        assert (table.find(hashes) == counts.T).all()
        assert Path("/proc/self/maps").read_text().count(str(tmp_path)) == 3


def test_remote_shard_is_downloaded_for_memory_mapping(tmp_path, monkeypatch):
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setattr(
        hash_arrays,
        "_resolve",
        lambda location: (remote_fs, location.removeprefix("store://")),
    )
    monkeypatch.setattr(
        hash_arrays.SparkFiles, "getRootDirectory", lambda: str(tmp_path)
    )
    hashes = np.arange(3, dtype=np.uint64)
    filename = hash_arrays.write_shard(
        "store://bucket", hashes, np.array([[4, 5, 6]]), np.uint32
    )
    assert hash_arrays.HashTable({0: f"store://bucket/{filename}"}, 1, 1).find(
        hashes
    ).tolist() == [[4], [5], [6]]
    assert (tmp_path / filename).exists()
