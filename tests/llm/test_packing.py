import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from claimguard.llm.packing import best_fit, empty_bins, fewest_bins, pack_sequences, packed_documents, token_pieces
from claimguard.llm.tokens import encoder, tokenizer_path


def test_ids_equal_those_of_the_tokenizers_library():
    plain = Tokenizer.from_file(tokenizer_path())
    rng = random.Random(3)
    parts = [" ", "  ", "\n", " \n", "\t", " ", "don't", "it's", "ab", "É", "ß1", "²x", "!!", "...", "<|endoftext|>", "'", "日本", "é", "😀", "\x1c", "1 000"]
    texts = ["", " ", "a ", " a", " " * 300_000 + "a", "x" * 20_000, "\n" * 300_000] + ["".join(rng.choices(parts, k=rng.randrange(1, 14))) for _ in range(4000)]
    for text in texts:
        want = np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        ids = encoder(tokenizer_path()).encode(text, allowed_special="all")
        assert np.array(ids, "<u4").tobytes() == want, repr(text[:100])


def test_local_search_empties_a_bin_that_best_fit_opens():
    lengths = [32, 35, 21, 19, 35, 16, 17, 23]
    bins = best_fit(lengths, 100)
    packed = empty_bins([list(b) for b in bins], lengths, 100)
    assert (len(bins), len(packed)) == (3, 2)


def test_no_packing_undercuts_the_bound():
    assert fewest_bins([600] * 50 + [400] * 50, 1000) == 50
    assert fewest_bins([600] * 50 + [401] * 50, 1000) == 50 + 21  # 401 fits beside no 600
    assert fewest_bins([501] * 7, 1000) == 7
    assert fewest_bins([500] * 7, 1000) == 4
    assert fewest_bins([], 1000) == 0


def test_copies_of_a_few_lengths_take_few_tries():
    lengths = [600] * 8000 + [401] * 8000 + [90] * 400
    packed = empty_bins(best_fit(lengths, 1000), lengths, 1000)
    assert sorted(i for b in packed for i in b) == list(range(len(lengths)))
    assert len(packed) == 12_000


def test_search_goes_on_until_no_exchange_is_left():
    rng = random.Random(1)
    lengths = [rng.randrange(200, 401) for _ in range(10_000)]
    packed = empty_bins(best_fit(lengths, 1024), lengths, 1024)
    assert sorted(i for b in packed for i in b) == list(range(10_000))
    assert len(packed) <= 2960


def test_every_item_is_packed_once_and_few_bins_are_used():
    rng = random.Random(5)
    for top in (500, 200, 40):
        lengths = [rng.randrange(1, top) for _ in range(3000)]
        packed = empty_bins(best_fit(lengths, 1024), lengths, 1024)
        assert sorted(i for b in packed for i in b) == list(range(3000))
        assert max(sum(lengths[i] for i in b) for b in packed) <= 1024
        assert len(packed) <= 1.02 * sum(lengths) / 1024 + 1


def test_documents_are_whole_and_sequences_gapless(spark, odd_dir):
    documents = spark.read.parquet(f"{odd_dir}/documents.parquet")
    rows = packed_documents(spark, odd_dir).collect()
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(sequences) <= 1.01 * sum(r["length"] for r in rows) / 1024 + 1
    assert sum(r["piece"] == 0 for r in rows) == documents.count()


def test_only_long_documents_are_cut(spark):
    df = spark.createDataFrame([(1, "a " * 1022 + "a", 0), (2, "a " * 3000, 0), (None, None, 0)], "doc_id long, text string, length int")
    rows = token_pieces(df).orderBy("doc_id", "piece").collect()
    assert [(r["doc_id"], r["start"], r["length"]) for r in rows][:2] == [(None, 0, 1), (1, 0, 1024)]
    cut = [r["length"] for r in rows if r["doc_id"] == 2]
    assert len(cut) == 3 and cut[1:] == [1024, 1024] and cut[0] < 1024
    assert rows[0]["ids_crc32"] == zlib.crc32(b"\x02\0\0\0")
    assert pack_sequences(token_pieces(df.limit(0))).count() == 0
