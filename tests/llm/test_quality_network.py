"""The convolutional quality network on made-up texts."""

from __future__ import annotations

import random

import numpy as np

from bourse.llm import quality_network as net

SCHEMA = "doc_id long, text string, score string"


def test_chunks_cover_every_window_of_a_text():
    for size in (0, 1, 255, 256, 257, 508, 509, 5000):
        text = bytes(random.Random(size).choices(range(1, 256), k=size))
        chunks, owner = net.cut_chunks([b"x", text])
        joined = [c.tobytes() for c in chunks[owner == 1]]
        windows = {text[i : i + net.WIDTH] for i in range(max(1, size - net.WIDTH + 1))}
        assert all(any(w in c for c in joined) for w in windows)


def test_slopes_equal_small_differences():
    draw = np.random.default_rng(0)
    network = net.Network.fresh(4, 3, seed=2)
    for name in ("filters", "lift", "hidden", "shift", "out", "bias"):
        setattr(network, name, getattr(network, name).astype(np.float64))
    chunks, owner, labels = draw.integers(0, 256, (5, net.CHUNK)).astype(np.uint8), np.array([0, 0, 1, 2, 2]), np.array([1.0, 0.0, 1.0])

    def loss() -> float:
        p = network.chances(chunks, owner, 3)
        return float(-np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p)))

    for w, g in zip(network.weights(), network.slopes(chunks, owner, labels)):
        place = np.unravel_index(np.abs(g).argmax(), g.shape)
        before, step = w[place], 1e-5
        w[place] = before + step
        high = loss()
        w[place] = before - step
        low = loss()
        w[place] = before
        assert abs((high - low) / (2 * step) - g[place]) < 1e-4 * max(1, abs(g[place]))


def test_junk_is_told_from_prose_on_held_out_texts_and_odd_rows_get_scores(spark):
    draw = random.Random(1)
    word = lambda: "".join(draw.choices("aeioulmnrst", k=draw.randint(2, 8)))
    texts = []
    for i in range(400):
        words = [word() for _ in range(draw.randint(30, 300))]
        texts.append(" ".join(w + "$$$" * (i % 2) for w in words))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, quality int")
    network = net.fit_network(*net.labelled_chunks(docs, labels), passes=4)
    scores = dict(net.score_texts(docs, network).where("doc_id >= 300").collect())
    assert np.mean([(s >= 0.5) == (i % 2 == 0) for i, s in scores.items()]) >= 0.97

    odd = spark.createDataFrame([(1, None, "x"), (1, None, "x"), (None, "", "x"), (2, "é" * 200_000, "x")], SCHEMA)
    got = net.score_texts(odd, network).collect()
    assert len(got) == 4 and all(0 <= r.score <= 1 for r in got) and got[0].score == got[1].score
    assert net.score_texts(odd.limit(0), network).count() == 0
    assert net.labelled_chunks(odd, labels.limit(0))[0].shape == (0, net.CHUNK)
