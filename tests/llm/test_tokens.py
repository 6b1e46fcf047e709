import itertools
import os
import random

import numpy as np
import pytest
import tiktoken
import tokenizers

from feedlens.llm import byte_pairs, token_counts
from feedlens.llm.split_pieces import PIECE, pieces

PARTS = ["<|endoftext|>", "  ", "'s", "'ll", "the", "ing", "\n\n", " a", "aaaa", "----", "​", "कि", "\x85", "\x1c",
         *"abcdeghilnorst ABC 0123 .,-'\t é ß 漢 😀 ’ ² "]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def random_texts(count, parts=40, seed=1):
    pick = random.Random(seed)
    return ["".join(pick.choice(PARTS) for _ in range(pick.randint(0, parts))) for _ in range(count)]


def test_fast_pieces_are_the_same_for_every_latin_character():
    for code in range(0x2100):
        text = f"a{chr(code)}b 1{chr(code)}2 {chr(code)} ,{chr(code)}."
        assert pieces(text) == PIECE.findall(text)


def test_counts_equal_the_library_however_texts_are_cut():
    count = token_counts.Counter(path("byte_bpe_50k.json"))
    library = tokenizers.Tokenizer.from_file(path("byte_bpe_50k.json"))
    pick = random.Random(2)
    for text in [*random_texts(2000), "a" * 3000, "word " * 500]:
        cuts = [0, *sorted(pick.choices(range(len(text) + 1), k=4)), len(text)]
        expected = len(library.encode(text, add_special_tokens=False).ids)
        assert count.tokens(text) == expected
        assert count.scan([count.chunk_map(text[a:b]) for a, b in zip(cuts, cuts[1:])]) == expected


def test_counting_needs_no_merging_of_neighbours(monkeypatch):
    count = token_counts.Counter(path("byte_bpe_50k.json"))
    library = tokenizers.Tokenizer.from_file(path("byte_bpe_50k.json"))
    monkeypatch.setattr(count.transducer, "merged", None)
    for text in random_texts(200, seed=3):
        assert count.tokens(text) == len(library.encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize("pairs, ordered", [
    ("a,a aa,a b,a aa,aa aab,a ba,ba", False),  # "aab" is never made
    ("a,a aa,a b,a aa,aa aa,b aab,a ba,ba", True),
    ("a,b b,a ab,a a,ba aba,b", False),  # "aba" is made in two ways
    ("ab,a a,b b,b", False),  # "aba" ranks before its half
])
def test_counts_equal_plain_merging_for_any_order_of_merges(pairs, ordered):
    ranks = {tuple(x.encode().split(b",")): n for n, x in enumerate(pairs.split())}
    transducer = token_counts.Transducer({b"a", b"b"} | {a + b for a, b in ranks}, ranks)
    assert transducer.ordered == ordered
    for length in range(1, 11):
        for letters in itertools.product(b"ab", repeat=length):
            assert transducer.count(bytes(letters)) == len(transducer.merged(bytes(letters)))


def test_count_tokens_handles_null_empty_long_and_repeated_rows(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "CHUNK_CHARS", 50)
    library = tokenizers.Tokenizer.from_file(path("byte_bpe_50k.json"))
    long = " ".join(random_texts(30))
    rows = [(1, None, 0), (2, "", 0), (3, long, 0), (4, "x" * 400, 0), (4, "x" * 400, 0), (None, "a b", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    found = sorted(token_counts.count_tokens(docs, path("byte_bpe_50k.json")).collect(), key=str)
    size = lambda text: len(library.encode(text or "", add_special_tokens=False).ids)
    expected = [(key, len((text or "").encode()), size(text)) for key, text, _ in rows]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert token_counts.count_tokens(docs.limit(0), path("byte_bpe_50k.json")).count() == 0


@pytest.fixture(scope="module")
def codec():
    return byte_pairs.Codec(path("byte_bpe_multi_50k.tiktoken"))


def test_ids_equal_the_library_and_decode_to_the_text(codec):
    library = tiktoken.Encoding("own", pat_str=PIECE.pattern, mergeable_ranks=codec.ids, special_tokens={})
    texts = [*random_texts(3000), "abab" * 700, "the" * 900]
    tokens = {rank: token for token, rank in codec.ids.items()}
    for text, ids in zip(texts, codec.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert byte_pairs.decode_ids(ids, tokens) == text.encode()


def test_encode_documents_keeps_rows_and_other_columns(spark):
    ranks = path("byte_bpe_multi_50k.tiktoken")
    docs = spark.createDataFrame([(1, None, "x"), (1, "", "y"), (None, "été", "z")], "doc_id long, text string, ids string")
    found = byte_pairs.encode_documents(docs, ranks)
    back = found.select("text", "n_tokens", byte_pairs.decoded(found.ids, ranks).alias("bytes")).collect()
    assert {(r.text, r.n_tokens > 0, bytes(r.bytes).decode()) for r in back} == {
        (None, False, ""), ("", False, ""), ("été", True, "été")}
