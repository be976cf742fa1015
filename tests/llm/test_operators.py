"""Corpus operators against brute force, exact round trips and odd rows.

All texts, pages and vectors here are made up for the tests.
"""

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tillroll.llm import (
    lattice_scoring,
    ngram_join,
    packing,
    paragraph_dedup,
    piece_encoding,
    quality_rules,
    repeated_text,
    similar_sets,
    token_files,
    vector_neighbours,
    warc,
)

DOCS = "doc_id bigint, text string, source string, ids int, n int, members int"


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def rows():
    """Texts with near copies, a shared passage, a very long one, and odd rows."""
    draw = random.Random(3)

    def prose(n):
        return " ".join("".join(draw.choices("aeioubcdstrnl", k=draw.randint(2, 8))) for _ in range(n))

    passage = prose(90)
    texts = [prose(120) for _ in range(12)]
    texts += [" ".join([*x.split()[:-2], "other", "end"]) for x in texts[:4]]
    texts += [f"{prose(30)}\n{passage}\n{prose(30)}" for _ in range(4)]
    texts += [texts[5], texts[5], "", None, " \n\t ", "one", "Two  words", "é ü ß ▁ x　y 12's", "ab" * 700, prose(9000)]
    return [(i, x, "host", 1, 2, 3) for i, x in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_packed_ids_come_back():
    for bits in (1, 7, 16, 17, 31):
        ids = np.random.default_rng(bits).integers(0, 2**bits, 1000, np.uint32)
        assert (token_files.unpack(token_files.pack(ids, bits), bits)[:1000] == ids).all()


def expected_ids(rows, name):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary(name))
    return {row[0]: [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 1] for row in rows}


def test_token_files_round_trip(spark, docs, nothing, rows, tmp_path):
    files = token_files.write_token_files(docs, str(tmp_path), vocabulary("word_bpe_49k.json"))
    start = 0
    read = {r.doc_id: r for r in token_files.read_token_files(spark, files, str(tmp_path)).collect()}
    for doc_id, ids in sorted(expected_ids(rows, "word_bpe_49k.json").items()):
        assert (read[doc_id].start, np.frombuffer(read[doc_id].ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    files = token_files.write_token_files(nothing, str(tmp_path / "none"), vocabulary("word_bpe_49k.json"))
    assert token_files.read_token_files(spark, files, str(tmp_path / "none")).count() == 0


def test_packing_keeps_every_id_once(docs, nothing, rows):
    pieces = packing.pack_documents(docs, vocabulary("byte_bpe_50k.json"), length=256, group_tokens=5000).collect()
    expected = expected_ids(rows, "byte_bpe_50k.json")
    for doc_id, ids in expected.items():
        own = sorted((p.start, p.ids) for p in pieces if p.doc_id == doc_id)
        assert np.frombuffer(b"".join(x for _, x in own), "<u4").tolist() == ids
    for sequence in {p.sequence_id for p in pieces}:
        inside = sorted((p.offset, p.length) for p in pieces if p.sequence_id == sequence)
        assert [x for x, _ in inside] == [sum(n for _, n in inside[:k]) for k in range(len(inside))]
        assert sum(n for _, n in inside) <= 256
    assert packing.pack_documents(nothing, vocabulary("byte_bpe_50k.json")).count() == 0


def test_packing_wastes_less_than_a_sequence():
    lengths = random.Random(1).choices(range(1, 5000), k=300)
    packed = packing.pack_lengths(lengths, 2048)
    assert len({x[3] for x in packed}) == math.ceil(sum(lengths) / 2048)


def test_pieces_agree_with_the_library(docs, nothing, rows):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    for row in piece_encoding.encode_and_decode(docs, vocabulary("piece_bpe_32k.model")).collect():
        ids = [*library.encode(rows[row.doc_id][1] or ""), library.eos_id()]
        assert (row.ids, row.decoded, row.n_corrected) == (ids, library.decode(ids), 0)
    assert piece_encoding.encode_and_decode(nothing, vocabulary("piece_bpe_32k.model")).count() == 0


def test_archives_round_trip(spark, tmp_path):
    big = "<p>é</p>" * 300
    pages = [(1, "http://a/", big), (2, None, big), (3, "http://c/\r\nX: y", "small"), (4, "u", "small"), (5, "u", None), (6, "u", big + "x")]
    table = spark.createDataFrame([(*x, "extra") for x in pages], "page_id bigint, url string, html string, digest string")
    warc.write_archives(table.repartition(2), str(tmp_path))
    read = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path), range_bytes=100).collect()}
    assert len(read) == 6
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert (read[page_id].payload_bytes, read[page_id].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert read[page_id].payload == (None if page_id == 1 else payload)
    assert (read[1].record_type, read[1].refers_to, read[2].record_type) == ("revisit", 2, "response")


def test_archive_reader_passes_over_damage(tmp_path):
    import pyarrow as pa

    whole = [warc.record(i, "u", b"text" * i, "00" * 20, None, "2000-01-01T00:00:00Z") for i in range(1, 4)]
    members = [zlib.compressobj(wbits=31) for _ in whole]
    first, second, third = (m.compress(x) + m.flush() for m, x in zip(members, whole, strict=True))
    damaged = first + warc.GZIP_MAGIC + second[: len(second) // 2] + third
    assert list(warc.records_in(pa.BufferReader(damaged), 0, len(damaged))) == [whole[0], whole[2]]


def test_frequent_lines_go_but_for_the_first(spark):
    own = [" ".join(f"w{i}x{j}" for j in range(60)) for i in range(80)]
    rows = [(i, f"Accept  all cookies\n{x}", "a") for i, x in enumerate(own)] + [(100, "accept all cookies", "b"), (101, None, None)]
    found = {r.doc_id: r for r in quality_rules.apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found[0].text == rows[0][1] and all(found[i].text == own[i] for i in range(1, 80))
    assert all(found[i].kept for i in range(80)) and found[100].text == "accept all cookies"
    assert (found[101].text, found[101].n_words, found[101].kept) == (None, 0, False)


def test_boilerplate_alone_is_rejected(spark):
    lines = [" ".join(f"menu{k}item{j}" for j in range(20)) for k in range(4)]
    rows = [(i, "\n".join([*lines, f"only {i}"]), "a") for i in range(60)]
    found = quality_rules.apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert [r.doc_id for r in found.where("kept").collect()] == [0]


def test_frequent_lines_by_share_or_number(spark):
    def own(host, i):
        return " ".join(f"{host}{i}x{j}" for j in range(60))

    # A small host's menu, a line that four of its documents share by chance, and a large host's notice in 4 percent.
    rows = [(i, f"{'the menu' if i < 6 else 'by chance' if i < 10 else f'other {i}'}\n{own('a', i)}", "a") for i in range(20)]
    rows += [(100 + i, f"{'the notice' if i < 60 else f'line {i}'}\n{own('b', i)}", "b") for i in range(1500)]
    found = quality_rules.apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    texts = {i: x for i, x, _ in rows}
    assert {r.doc_id for r in found if r.text != texts[r.doc_id]} == {*range(1, 6), *range(101, 160)}
    assert all(r.text == texts[r.doc_id].split("\n")[1] for r in found if r.text != texts[r.doc_id])


def components_of(sets, percent):
    label = {k: k for k in sets}
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    return label


@pytest.mark.parametrize("crowded", [100, 1])
def test_ngram_groups_equal_all_pairs(docs, nothing, rows, crowded, monkeypatch):
    monkeypatch.setattr(similar_sets, "_CROWDED", crowded)
    sets = {row[0]: set(similar_sets.shingles(row[1] or "", 3).tolist()) for row in rows}
    found = ngram_join.group_by_ngrams(docs, width=3, percent=90).collect()
    label = components_of(sets, 90)
    assert sorted(map(tuple, found)) == [(i, len(sets[i]), label[i]) for i in sorted(sets)]
    if crowded == 1:
        assert ngram_join.group_by_ngrams(nothing).count() == 0


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_key_and_boilerplate_gives_few(percent):
    draw = np.random.default_rng(5)
    for n in (4, 5, 9, 10, 31, 60, 250, 700):
        for _ in range(40):
            members = np.unique(draw.integers(0, 2**64, 2 * n, np.uint64))
            draw.shuffle(members)
            # Drops and adds as many members as similar sets may differ in.
            lost = int(draw.integers(0, n * (100 - percent) // 100 + 1))
            more = max((100 * (n - lost) - percent * n) // percent, 0)
            x, y = np.sort(members[:n]), np.sort(members[lost : n + more])
            assert 100 * len(np.intersect1d(x, y)) >= percent * len(np.union1d(x, y))
            differ = np.bitwise_count((ngram_join._sketch(x) ^ ngram_join._sketch(y)).view(np.uint64)).sum()
            assert differ <= lost + more
            if lost + more:
                assert np.intersect1d(ngram_join._keys(x, percent), ngram_join._keys(y, percent)).size
    # 20 common members among 500 of each set: nearly all keys are the set's own.
    common = draw.integers(0, 2**64, 20, np.uint64)
    sets = [np.unique(np.concatenate([common, draw.integers(0, 2**64, 480, np.uint64)])) for _ in range(50)]
    times = np.unique(np.concatenate([ngram_join._keys(x, percent) for x in sets]), return_counts=True)[1]
    assert times[times > 1].sum() < 0.01 * times.sum()


def test_sets_of_a_common_key_make_no_row_per_pair(spark, monkeypatch):
    draw = np.random.default_rng(8)
    sets = [np.unique(draw.integers(0, 2**64, 100, np.uint64)) for _ in range(60)]
    sets.append(np.unique(np.append(sets[30][1:], draw.integers(0, 2**64, 1, np.uint64))))
    rows = [(n, len(x), ngram_join._sketch(x).tolist(), x.view(np.int64).tolist()) for n, x in enumerate(sets)]
    table = spark.createDataFrame(rows, "id bigint, n bigint, sketch array<bigint>, members array<bigint>")
    compared, may_link = [], similar_sets._may_link

    def counted(pairs, *others):
        compared.append(pairs.count())
        return may_link(pairs, *others)

    monkeypatch.setattr(similar_sets, "_may_link", counted)
    index = table.selectExpr("7L AS key", "id", "n")
    links = similar_sets.link_similar(index, lambda ids: table.select("id", "members").join(ids, "id"), 80, table.select("id", "n", "sketch"))
    assert [tuple(r) for r in links.where("a != b").collect()] == [(60, 30)]
    assert sum(compared) < 4 * len(sets)


@pytest.mark.parametrize("crowded", [1, 100])
def test_sets_of_long_texts_are_told_apart_by_sketches(spark, crowded, monkeypatch):
    monkeypatch.setattr(similar_sets, "_CROWDED", crowded)
    draw = np.random.default_rng(3)
    sets = [np.unique(draw.integers(0, 2**64, n, np.uint64)) for n in (7900, 8000, 8100, 9000, 300)]
    # More than 8192 members, which doubles the sketch, of which 8000 are another set's.
    sets.append(np.unique(np.concatenate([sets[1], draw.integers(0, 2**64, 400, np.uint64)])))
    rows = [(n, len(x), ngram_join._sketch(x).tolist(), x.view(np.int64).tolist()) for n, x in enumerate(sets)]
    table = spark.createDataFrame(rows, "id bigint, n bigint, sketch array<bigint>, members array<bigint>")
    read = []

    def members_of(ids):
        read.extend(r.id for r in ids.collect())
        return table.select("id", "members").join(ids, "id")

    links = similar_sets.link_similar(table.selectExpr("7L AS key", "id", "n"), members_of, 80, table.select("id", "n", "sketch"))
    assert {(max(r), min(r)) for r in links.where("a != b").collect()} == {(5, 1)}
    assert set(read) == {1, 5}


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(8, 20)] + [(3, 19), (3, 3)]
    found = similar_sets.components(spark.createDataFrame(chain + star, "a bigint, b bigint")).collect()
    assert sorted(map(tuple, found)) == [(i, 3) for i in (3, *range(7, 20))] + [(i, 100) for i in range(100, 141)]


def test_repeated_paragraphs(docs, rows):
    found = paragraph_dedup.repeated_paragraphs(docs).collect()
    assert {r.doc_id for r in found} == {0, 1, 2, 3, 12, 13, 14, 15, 5, 16, 17, 18, 19, 20, 21}
    assert sum(r.kept for r in found) == 6
    assert all(rows[r.doc_id][1][r.start : r.start + r.length] == rows[r.doc_id][1].split("\n")[r.paragraph] for r in found)


def test_repeated_passages_are_found_wherever_they_stand(spark):
    draw = random.Random(6)
    passage, *own = ([f"{draw.choice('aéou')}{draw.randrange(10**6)}" for _ in range(n)] for n in (50, 90, 90, 90, 90))
    broken = "\n".join(" ".join(passage[k : k + 7]) for k in range(0, 50, 7))
    texts = [" ".join([*own[0], *passage, *own[1]]), " ".join([*own[2], *passage]), f"{' '.join(own[3])}\n{broken}", "la la " * 40]
    found = paragraph_dedup.repeated_paragraphs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.first_doc, r.kept) for r in found if r.doc_id < 3} == {(0, 0, True), (1, 0, False), (2, 0, False)}
    for r in found:
        words = texts[r.doc_id][r.start : r.start + r.length].split()
        assert len(words) == r.n_words == 20 and (r.doc_id == 3 or set(words) <= set(passage))


@pytest.mark.parametrize("crowded", [20_000, 1])
def test_repeated_strings_equal_brute_force(docs, nothing, rows, crowded, monkeypatch):
    monkeypatch.setattr(repeated_text, "_CROWDED", crowded)
    length, texts = 100, {row[0]: (row[1] or "").encode() for row in rows}
    keys = {r.row: r.doc_id for r in docs.select(repeated_text.row_key().alias("row"), "doc_id").collect()}
    repeated = {keys[r.row]: r.n_repeated for r in repeated_text.repeated_bytes(docs, length).collect()}
    times = Counter(x[s : s + length] for x in texts.values() for s in range(len(x) - length + 1))
    for row in repeated_text.remove_repeats(docs, length).collect():
        text = texts[row.doc_id]
        gone = {b for s in range(len(text) - length + 1) if times[text[s : s + length]] > 1 for b in range(s, s + length)}
        assert row.kept_bytes == bytes(x for b, x in enumerate(text) if b not in gone)
        assert {b for x in row.removed for b in range(x.start, x.end)} == gone
        assert repeated.get(row.doc_id, 0) == len(gone)
    assert repeated_text.remove_repeats(nothing).count() == repeated_text.repeated_bytes(nothing, length).count() == 0


def test_removing_repeats_keeps_columns_of_any_name(docs):
    named = docs.selectExpr("*", "doc_id AS _row", "doc_id AS ranges", "doc_id AS row", "doc_id AS removed")
    found = repeated_text.remove_repeats(named, 100)
    assert found.columns == [*named.columns[:-1], "removed", "kept_bytes", "kept_text"]
    assert found.where("doc_id = _row AND doc_id = ranges AND doc_id = row").count() == docs.count()


def test_pipeline_cuts_passages_of_fifty_words(spark):
    draw = random.Random(8)
    own = [" ".join("".join(draw.choices("aeioubcdstrnl", k=5)) for _ in range(n)) for n in (50, 200, 200, 200)]
    rows = [(1, f"{own[1]} {own[0]} {own[2]}"), (2, f"{own[3]} {own[0]}"), (3, own[2][:200] + own[3][:200])]
    docs = spark.createDataFrame([(i, x, len(x)) for i, x in rows], "doc_id long, text string, n_chars long")
    left = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_text(spark, docs, "").collect()}
    assert not any(own[0] in x for x in left.values())
    assert left == {1: f"{own[1]} {own[2]}", 2: own[3], 3: rows[2][1]}


def test_near_vectors_find_groups(spark):
    draw = np.random.default_rng(2)
    centres = draw.standard_normal((40, 16))
    vectors = [(int(i), (centres[i % 40] + 0.03 * draw.standard_normal(16)).tolist()) for i in range(200)]
    odd = [(200, None), (201, [0.0] * 16), (202, [math.nan] * 16), (203, []), (204, [None] * 16), (205, [1.0]), (206, [2.0])]
    found = {r.vec_id: r for r in vector_neighbours.near_vectors(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")).collect()}
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (4, i % 40, i < 40) for i in range(200))
    assert all((found[i].n_links, found[i].kept) == (0, True) for i in range(200, 205))
    assert (found[206].n_links, found[206].component_id) == (1, 205)


def test_lattice_adds_up_all_segmentations():
    first, further, weights = lattice_scoring.vocabulary(vocabulary("piece_bpe_32k.model"))
    lattice = lattice_scoring.Lattice(first, further, weights)

    def paths(rest, pieces):
        if not rest:
            return 1.0
        return sum(math.exp(lattice.log[pieces[rest[:k]]]) * paths(rest[k:], further) for k in range(1, len(rest) + 1) if rest[:k] in pieces)

    for word in (b"the", b"station", "né".encode()):
        whole = paths(word, first) + math.exp(lattice.log[first[b""]]) * paths(word, further)
        assert math.isclose(math.log(whole) + lattice.log[-1], lattice.log_probabilities([b"other", word])[1])


@pytest.mark.parametrize("section", [50, 4096])
def test_long_words_keep_all_segmentations(section, monkeypatch):
    monkeypatch.setattr(lattice_scoring, "SECTION", section)
    first, further, weights = lattice_scoring.vocabulary(vocabulary("piece_bpe_32k.model"))
    lattice = lattice_scoring.Lattice(first, further, weights)
    words = [b"http://example.org/" + b"station/information/" * 9, "これは空白のない長い文です。".encode() * 5, b"thestation" * 6 + b"the", b"the" * 22]
    for word in words:
        sums = [lattice.log[first[word[:end]]] if word[:end] in first else -math.inf for end in range(len(word) + 1)]
        for end in range(1, len(word) + 1):
            sums[end] = np.logaddexp.reduce([sums[end], *(sums[k] + lattice.log[further[word[k:end]]] for k in range(end) if word[k:end] in further)])
        assert math.isclose(sums[-1] + lattice.log[-1], lattice.log_probabilities([word])[0])
    long = lattice.expected_counts(words)
    monkeypatch.setattr(lattice_scoring, "SHORT", 1000)
    assert np.allclose(long, lattice.expected_counts(words))


def test_words_are_scored_many_at_a_time(monkeypatch):
    monkeypatch.setattr(lattice_scoring, "TOGETHER", 25)
    batches = [pa.RecordBatch.from_pydict({"word": [b"%d" % n for n in range(at, at + 10)]}) for at in range(0, 70, 10)]
    found = list(lattice_scoring._together(iter(batches)))
    assert [x.num_rows for x in found] == [30, 30, 10]
    assert pa.Table.from_batches(found) == pa.Table.from_batches(batches)


def test_scores_of_documents(docs, nothing, rows):
    found = {r.doc_id: r for r in lattice_scoring.score_documents(docs, vocabulary("piece_bpe_32k.model")).collect()}
    held_out = {row[0] for row in rows if zlib.crc32(str(row[0]).encode()) % 5 == 1}
    words = {row[0]: [*(row[1] or "").encode().lower().split(), None] for row in rows}
    counts = Counter(w for i, x in words.items() if i not in held_out for w in x)
    n, smoothing = counts.total(), math.log10(counts.total() + 0.5 * (len(counts) + 1))
    for i, x in words.items():
        base = sum(math.log10(counts[w] + 0.5) - smoothing for w in x)
        assert (found[i].held_out, found[i].n_tokens, found[i].train_tokens) == (i in held_out, len(x), n)
        assert math.isclose(found[i].base_score, base) and found[i].score < 0
    assert lattice_scoring.score_documents(nothing, vocabulary("piece_bpe_32k.model")).count() == 0
