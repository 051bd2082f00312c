"""The corpus operators on small rows with odd values, against brute force.

All texts, numbers and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest

import corpus_pipeline
from notesift.llm import (chat_snapshots, decontamination, language_id, packing, pseudonyms, repeated_passages,
                          simhash_anchors, token_store, toxicity, vector_graph)
from notesift.llm.common import forest

DOCS = "doc_id long, text string, component_id string, score string, key int"
WORDS = [a + b for a in "ka lo mi tu re so va ni pe du".split() for b in "sta rin mol gev bux tad fel".split()]


def prose(n: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def texts() -> list[str | None]:
    shared = prose(60, 999)
    return [None, "", "   ", "one", prose(40, 1), prose(40, 1), prose(20, 2) + " " + shared + " " + prose(9, 3),
            shared + " " + prose(50, 4), "ab" * 300, prose(9000, 5), prose(39, 1).upper(), "naïve Ünï-çode, 'quotes'."]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", "y", 1) for i, t in enumerate(texts())], DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def encoded(text: str | None, end: int) -> bytes:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4").tobytes()


def groups(n: int, linked) -> list[int]:
    root = list(range(n))
    for _ in range(n):
        for i in range(n):
            for j in range(n):
                if linked(i, j):
                    root[i] = root[j] = min(root[i], root[j])
    return root


def test_simhash_groups_equal_brute_force(docs, nothing):
    prints = [simhash_anchors.fingerprint(t, 3) for t in texts()]
    want = groups(len(prints), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 3)
    rows = simhash_anchors.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {
        i: (f"{p:016x}", want[i]) for i, p in enumerate(prints)}
    assert simhash_anchors.near_duplicates(nothing).count() == 0


def test_close_fingerprints_always_meet_at_an_anchor():
    rng = np.random.default_rng(1)
    fp = rng.integers(-2**63, 2**63 - 1, 300)
    flips = np.array([sum(1 << int(b) for b in rng.choice(63, 3, replace=False)) for _ in fp], np.int64)
    import pyarrow as pa

    batch = pa.RecordBatch.from_arrays([pa.array(np.concatenate([fp, fp ^ flips]))], ["fp"])
    at, home = {}, {}
    for out in simhash_anchors._at_anchors(3)([batch]):
        for anchor, is_home, x in zip(*(c.to_pylist() for c in out.columns), strict=True):
            at.setdefault(x, set()).add(anchor)
            if is_home:
                home.setdefault(x, set()).add(anchor)
    assert all(home[a] & at[b] for a, b in zip(fp.tolist(), (fp ^ flips).tolist(), strict=True))


def test_repeats_equal_brute_force(docs, nothing):
    data = [(t or "").encode() for t in texts()]
    seen: dict[bytes, int] = {}
    for d in data:
        for s in range(len(d) - 199):
            seen[d[s:s + 200]] = seen.get(d[s:s + 200], 0) + 1
    for r in repeated_passages.remove_repeats(docs).collect():
        d = data[r.doc_id]
        gone = np.zeros(len(d), bool)
        for s in range(len(d) - 199):
            if seen[d[s:s + 200]] > 1:
                gone[s:s + 200] = True
        kept = np.frombuffer(d, np.uint8)[~gone].tobytes()
        assert (r.n_bytes, r.n_removed, bytes(r.kept), r.kept_sha256) == (
            len(d), gone.sum(), kept, hashlib.sha256(kept).hexdigest())
        assert r.n_spans == len(r.spans) == np.sum(np.diff(np.r_[0, gone.astype(int)]) == 1)
    assert repeated_passages.remove_repeats(nothing).count() == 0


def test_packing_places_every_id_once(docs, nothing):
    pieces = packing.pack_documents(docs, window=256, open_windows=2).collect()
    for i, t in enumerate(texts()):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert b"".join(bytes(p.ids) for p in own) == encoded(t, 2)
        assert {p.doc_tokens for p in own} == {len(encoded(t, 2)) // 4}
    sequences: dict[int, list] = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for spans in sequences.values():
        ends = np.cumsum([n for _, n in sorted(spans)])
        assert [o for o, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert packing.pack_documents(nothing).count() == 0


def test_token_store_round_trip(spark, docs, nothing, tmp_path):
    token_store.write_store(docs.repartition(3), f"{tmp_path}/store")
    start = 0
    for r in token_store.read_store(spark, f"{tmp_path}/store").orderBy("doc_id").collect():
        ids = encoded(texts()[r.doc_id], 1)
        assert (bytes(r.ids), r.start, r.n_tokens) == (ids, start, len(ids) // 4)
        start += r.n_tokens
    token_store.write_store(nothing, f"{tmp_path}/empty")
    assert token_store.read_store(spark, f"{tmp_path}/empty").count() == 0


def test_leaks_are_found_and_clean_documents_kept(spark):
    items = [(1, prose(30, 50) + ". " + prose(8, 51) + "."), (2, prose(40, 52)), (3, None), (4, "")]
    rows = [(0, prose(300, 60) + " " + items[0][1].upper().replace(" ", "\n") + " " + prose(200, 61)), (1, prose(500, 62)),
            (2, items[1][1]), (3, None), (4, ""), (5, items[0][1][:90] + prose(60, 63)), (2, items[1][1])]
    docs = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, item_id int")
    items = spark.createDataFrame(items, "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()) == [(0, 1), (2, 2), (2, 2)]
    assert sorted(r.doc_id for r in decontamination.without_leaks(docs, items).collect()) == [1, 3, 4, 5]
    assert decontamination.without_leaks(docs, items.limit(0)).count() == len(rows)


def test_pseudonyms_keep_formats_and_links(spark):
    values = ["4539 5787 6362 1486", "4539578763621486", "192.168.10.1", "2024-02-29", "02/28/2023", "ann.lee@example.org",
              "+1 (212) 555-0187", "123-45-6789"]
    left = ["4539578763621487", "2024-02-30", "300.1.1.1", "12 apples", "3.14159"]
    text = "; ".join([*values, *left])
    docs = spark.createDataFrame([(1, text, 0), (2, f"again {values[3]} and {values[5]}", 0), (3, None, 0), (4, "", 0)],
                                 "doc_id long, text string, n_chars int")
    out = {r.doc_id: r for r in pseudonyms.pseudonymize(docs, "key", count="n").collect()}
    new = out[1].text.split("; ")
    assert out[1].n == len(values) and new[len(values):] == left
    assert not set(new) & set(values)
    for i in (0, 1, 3, 4, 6, 7):
        assert [c.isdigit() or c for c in values[i]] == [c.isdigit() or c for c in new[i]]
    assert new[0].replace(" ", "") == new[1]
    assert out[2].text == f"again {new[3]} and {new[5]}" and out[3].text is None and out[4].text == ""
    assert out[1].n_chars == len(out[1].text)
    other = pseudonyms.pseudonymize(docs, "other", count="n").where("doc_id = 1").first().text.split("; ")
    assert other[0] != new[0]


def test_pseudonyms_are_a_permutation(spark):
    days = spark.sql("select id as doc_id, cast(date_add(date'1999-01-01', cast(id as int)) as string) as text from range(3000)")
    assert pseudonyms.pseudonymize(days, "key").select("text").distinct().count() == 3000


def test_credentials_are_replaced_in_any_case(spark):
    # Made-up secrets.
    secret = "0123456789ABCDEF0123456789abcdef01234567"
    said = [f'{word} = "{secret}"' for word in ("token", "TOKEN", "Api_Key", "PASSWORD")]
    docs = spark.createDataFrame(list(enumerate(said)), "doc_id long, text string")
    out = pseudonyms.pseudonymize(docs, "key", count="n").orderBy("doc_id").collect()
    assert [r.n for r in out] == [1] * len(said) and not any(secret in r.text for r in out)


def test_only_maximal_conversations_stay(spark):
    def turns(conv, *said):
        return [(conv, i, "user" if i % 2 == 0 else "assistant", t) for i, t in enumerate(said)]

    rows = [*turns(1, "a", "b"), *turns(2, "a", "b", "c"), *turns(3, "a", "b", "c"), *turns(4, "a", "x"), *turns(5, None),
            *turns(4, "a", "x"), (None, 0, "user", "lost"), *turns(6, *["t"] * 600), *turns(7, *["t"] * 300)]
    out = chat_snapshots.render_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    got: dict[int, str] = {}
    for r in out.orderBy("conv_id", "part").collect():
        got[r.conv_id] = got.get(r.conv_id, "") + r.text
    assert set(got) == {2, 4, 5, 6}
    assert got[4] == "<|user|>\na<|end|>\n<|assistant|>\nx<|end|>\n" and got[6].count("<|end|>") == 600


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(60, 16))
    x = np.concatenate([x, x[:30] + 0.05 * rng.normal(size=(30, 16)), x[:5]])
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, []]
    out = vector_graph.near_duplicates(spark.createDataFrame(
        rows + [(1000 + i, v, 1) for i, v in enumerate(odd)], "vec_id long, embedding array<double>, n_links int")).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    want = groups(len(x), lambda i, j: near[i, j])
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in out} == {
        **{i: (int(near[i].sum()) - 1, want[i], want[i] == i) for i in range(len(x))},
        **{1000 + i: (0, 1000 + i, True) for i in range(len(odd))}}


def test_dense_group_over_many_cells_keeps_all_links(spark, monkeypatch):
    monkeypatch.setattr(vector_graph, "CELL", 4)
    monkeypatch.setattr(vector_graph, "PACKED_VALUES", 3_000)
    rng = np.random.default_rng(5)
    x = np.concatenate([np.eye(16)[:1] + 0.05 * rng.normal(size=(800, 16)), rng.normal(size=(40, 16))])
    rows = [(i, v.tolist()) for i, v in enumerate([*x, x[0]])]
    out = vector_graph.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    x = np.concatenate([x, x[:1]])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    node, root = forest(*np.nonzero(near))
    assert {r.vec_id: (r.n_links, r.component_id) for r in out} == {
        int(i): (int(near[i].sum()) - 1, int(c)) for i, c in zip(node, root, strict=True)}


def test_language_on_held_out_documents(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet").where("lang is not null")
    model = language_id.fit(docs.where("doc_id % 5 <> 0"))
    rows = language_id.predict(docs.where("doc_id % 5 = 0"), model).select("lang", "lang_pred", "score").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97 and all(0 <= r.score <= 1 for r in rows)
    assert [model.predict(t) for t in (None, "", "12 !?")] == [("und", 0.0)] * 3


def test_unlabelled_documents_with_letters_stay(spark):
    rows = [(0, None), (1, ""), (2, "12 !?"), (3, prose(9, 1)), (4, "да")]
    docs = spark.createDataFrame([(i, t, None) for i, t in rows], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [3, 4]


def test_disguised_insults_score_like_plain_ones(spark):
    insults = ["stupid", "idiot", "loser"]
    rows = [(i, prose(30, i) + (f" {insults[i % 3]} {insults[(i + 1) % 3]} " if i % 4 == 0 else " ") + prose(9, -i), int(i % 4 == 0))
            for i in range(400)] + [(500, None, 0), (501, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs, docs)
    score = model.scorer()
    for said in ("you stupid idiot", "you 5tup1d 1d10t", "you s t u p i d   i.d.i.o.t", "you stuuupid idioooot"):
        assert score(f"{prose(20, 7000)} {said}") > 0.5, said
    assert all(score(t) < 0.5 for t in (None, "", prose(40, 7001)))
    assert toxicity.score(docs, model).where("score is null").count() == 0


def test_crc_of_folds_matches_zlib(spark):
    from notesift.llm.common import held_out

    rows = spark.range(50)
    got = {r.id: r.h for r in rows.select("id", held_out(rows.id).alias("h")).collect()}
    assert got == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in range(50)}
