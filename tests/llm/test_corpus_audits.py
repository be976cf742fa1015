"""Benchmark passages, filter audits and token alignment against brute force.

All texts here are made up for the tests.
"""

import os
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import benchmark_overlap, filter_audit, tokenizer_alignment

#: Columns beyond doc_id and text bear names that the operators use inside.
DOCS = "doc_id bigint, text string, row int, window int, digest string, failed int, text_key int, mark int, part string"


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def passage():
    draw = random.Random(5)
    return [draw.choice(["alpha", "Beta", "gamma", "δέλτα", "12", "zeta", "eta"]) + str(draw.randrange(60)) for _ in range(40)]


@pytest.fixture(scope="module")
def rows(passage):
    """Texts that share passages, copies, a very long one, and odd rows."""
    draw = random.Random(7)

    def prose(n):
        return " ".join("".join(draw.choices("aeiouTbcdstnl", k=draw.randint(1, 7))) for _ in range(n))

    texts = [prose(draw.randint(5, 300)) for _ in range(20)]
    texts += [f"{prose(9)}. {' - '.join(passage[a:b])}!\n{prose(20)}" for a, b in [(0, 10), (3, 12), (5, 40), (0, 9), (29, 40)]]
    texts += ["  ".join(passage[:11]).upper() + " " + " ".join(passage[20:33]), "the SHORT item, twice: the short item"]
    texts += [texts[0], texts[1], texts[1], "", "", None, " ", "\n\t", "x", "a  b\n  c ", "# $5 AB", "▁ x ▁", "<|endoftext|> </s>", "日本語の文 ñandú"]
    texts += ["ab" * 900, " " * 300, prose(9000)]
    held = [(n, x, 1, 2, "c", 3, 4, 5, "de" if n % 3 else None) for n, x in enumerate(texts)]
    return [*held, held[2], (None, texts[0], 1, 2, "c", 3, 4, 5, "de"), (None, None, 1, 2, "c", 3, 4, 5, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def ordered(rows):
    return sorted(map(tuple, rows), key=str)


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


@pytest.mark.parametrize("width", [10, 4, 1])
def test_benchmark_passages_equal_those_of_all_windows(spark, docs, rows, passage, width):
    items = [(1, " ".join(passage)), (20, " ".join(passage[5:30])), (3, "The short item"), (3, "x"), (4, ""), (5, None), (None, "ab ab")]
    items += [(6, " ".join(passage[:9])), (1, " ".join(passage))]
    windows = {}
    for item, text in items:
        of = words(text)
        size = min(len(of), width)
        for at in range(len(of) - size + 1) if of else []:
            windows.setdefault(tuple(of[at : at + size]), set()).add(item)
    expected = []
    for doc_id, text, *_ in rows:
        of, hit, found = words(text), set(), set()
        for size in {len(x) for x in windows}:
            for at in range(len(of) - size + 1):
                if tuple(of[at : at + size]) in windows:
                    hit.update(range(at, at + size))
                    found |= windows[tuple(of[at : at + size])]
        expected.append((doc_id, len(of), len(hit), sorted(str(x) for x in found if x is not None)))
    benchmark = spark.createDataFrame([(*x, 0, "s") for x in items], "item_id bigint, text string, width int, set string")
    got = benchmark_overlap.find_benchmark_passages(docs, benchmark, width).collect()
    assert ordered(got) == ordered(expected)
    assert any(x[2] for x in expected)


def test_benchmark_passages_of_empty_tables(spark, docs, rows, nothing):
    none = spark.createDataFrame([], "item_id bigint, text string")
    some = spark.createDataFrame([(1, "x")], "item_id bigint, text string")
    assert benchmark_overlap.find_benchmark_passages(nothing, some).count() == 0
    clean = benchmark_overlap.find_benchmark_passages(docs, none).collect()
    assert len(clean) == len(rows)
    assert {(x["n_hit"], tuple(x["items"])) for x in clean} == {(0, ())}


def failures(rows):
    """The filters that each row fails, by plain rules."""
    first = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    for doc_id, text, *_ in rows:
        text = text or ""
        of = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield "".join(
            letter
            for letter, fails in {
                "A": len(of) < 100,
                "B": 100 * len(set(of)) < 80 * len(of),
                "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                "D": bool(re.search(r"[#$%&*|]", text)),
                "E": doc_id is not None and first[text] < doc_id,
            }.items()
            if fails
        )


def test_filter_audit_equals_applying_every_order(docs, rows):
    failed = filter_audit.failed_filters(docs).withColumn("long", F.col("doc_id") % 2 == 0)
    got = filter_audit.audit_filters(failed, "ABCDE", "part", ["long"]).collect()
    expected = []
    fails = list(failures(rows))
    for part in {x[-1] for x in rows}:
        mine = [(f, x[0] is not None and x[0] % 2 == 0) for f, x in zip(fails, rows, strict=True) if x[-1] == part]
        steps = []
        for order in permutations("ABCDE"):
            left = mine
            for step, letter in enumerate(order, 1):
                removed = [x for x in left if letter in x[0]]
                left = [x for x in left if letter not in x[0]]
                of = sum(letter in x[0] for x in mine)
                alone = sum(x[0] == letter for x in mine)
                steps.append([part, "".join(order), step, len(left), len(removed), of - len(removed), alone, sum(x[1] for x in removed)])
        total = Counter()
        for x in steps:
            total[x[1][x[2] - 1]] += x[4]
        expected += [(*x, total[x[1][x[2] - 1]]) for x in steps]
    assert ordered(got) == ordered(expected)


def test_filter_audit_of_an_empty_table(nothing):
    failed = filter_audit.failed_filters(nothing)
    assert failed.count() == 0
    assert filter_audit.audit_filters(failed, "ABCDE", "part", []).count() == 0


def test_repeats_are_found_when_the_sketch_is_full(docs, rows, monkeypatch):
    monkeypatch.setattr(filter_audit, "_BLOCK", 8)
    monkeypatch.setattr(filter_audit, "_LARGEST", 16)
    got = filter_audit.failed_filters(docs).select("doc_id", "failed").collect()
    expected = [(x[0], sum(1 << "ABCDE".index(letter) for letter in f)) for x, f in zip(rows, failures(rows), strict=True)]
    assert ordered(got) == ordered(expected)


def test_common_ends_equal_the_intersection():
    draw = np.random.default_rng(2)
    for size in [0, 1, 5, 700, 700]:
        x, y = (np.unique(draw.integers(0, 1000, n)) for n in (size, 400))
        _, of_x, of_y = np.intersect1d(x, y, return_indices=True)
        for found, right in zip(tokenizer_alignment.common_ends(x, y), (of_x, of_y), strict=True):
            assert found.tolist() == right.tolist()


def test_aligned_tokens_equal_those_of_whole_texts(docs, rows):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    files = vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    expected, held = [], Counter()
    for doc_id, text, *_ in rows:
        groups = []
        if text and "▁" not in text:
            encoded = a.encode(" " + text, add_special_tokens=False)
            # Ends in characters; those of tokens that hold a part of a character only are told apart by bytes.
            sizes = [len(bytes(tokenizer_alignment._byte_letters()[x] for x in t)) for t in encoded.tokens]
            left = list(zip(encoded.ids, np.cumsum(sizes).tolist(), strict=True))
            sizes = [1 if b.is_byte(x) else len(b.id_to_piece(x).replace("▁", " ").encode()) for x in b.encode(text)]
            right = list(zip(b.encode(text), np.cumsum(sizes).tolist(), strict=True))
            start = 0
            for end in sorted({x for _, x in left} & {x for _, x in right}):
                groups.append([[n for n, x in side if start < x <= end] for side in (left, right)])
                start = end
        links = Counter((x, y) for of_a, of_b in groups for x in of_a for y in of_b)
        held.update(links.keys())
        expected.append((doc_id, groups, links))
    highest = Counter()
    for (x, _), n in held.items():
        highest[x] = max(highest[x], n)
    expected = [
        (
            doc_id,
            *(sum(len(x[side]) for x in groups) for side in (0, 1)),
            len(groups),
            links.total(),
            ";".join("|".join(",".join(map(str, x)) for x in of) for of in groups),
            sum(n for x, n in links.items() if held[x] == highest[x[0]]),
            sum(n * held[x] for x, n in links.items()),
        )
        for doc_id, groups, links in expected
    ]
    assert ordered(tokenizer_alignment.rate_links(tokenizer_alignment.align_tokens(docs, *files)).collect()) == ordered(expected)


def test_recurring_words_stay_when_the_memory_is_full(monkeypatch):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    batches = [["a stone and a stone"], ["one more stone"], [" ".join(f"w{n}" for n in range(at, at + 30)) for at in (0, 30)], ["a stone, w3 and more"]]
    expected = [tokenizer_alignment.Aligner(*files).align(x) for x in batches]
    monkeypatch.setattr(tokenizer_alignment, "_REMEMBERED", 50)
    aligner = tokenizer_alignment.Aligner(*files)
    for n, (texts, whole) in enumerate(zip(batches, expected, strict=True)):
        found = aligner.align(texts)
        assert found[1] == whole[1]
        assert all((found[k] == whole[k]).all() for k in (0, 2, 3))
        if n == 2:
            assert " stone" in aligner._number and " and" not in aligner._number


def test_alignment_of_an_empty_table(nothing):
    files = vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")
    assert tokenizer_alignment.rate_links(tokenizer_alignment.align_tokens(nothing, *files)).count() == 0
