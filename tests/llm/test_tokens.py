import random
from hashlib import sha256
from zlib import crc32

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from supplyscope.llm import sentencepiece_codec, token_store
from supplyscope.session import work_folder

from .conftest import tokenizer

PIECES = tokenizer("piece_bpe_32k.model")


def test_pieces_equal_the_sentencepiece_library(spark, docs, rows):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    want = []
    for doc_id, text in rows:
        ids = library.encode(text or "")
        back = library.decode(ids)
        want.append((doc_id, len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(), sha256(back.encode()).hexdigest()))
    got = [tuple(r)[:4] for r in sentencepiece_codec.round_trip(docs, PIECES).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_random_strings_and_ids():
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    with open(PIECES, "rb") as f:
        codec = sentencepiece_codec.PieceCodec(f.read())
    rng = random.Random(1)
    texts = ["".join(rng.choice("  ab▁c\n\té日😀\x00the") for _ in range(rng.randint(0, 60))) for _ in range(500)]
    texts += [" " * 60 + "x", "aaab" * 40, "▁", "\n"]
    ids, bounds = codec.encode(texts)
    for text, a, b in zip(texts, bounds[:-1], bounds[1:]):
        assert library.encode(text) == ids[a:b].tolist()
    for _ in range(500):  # any ids, broken characters included
        some = [rng.choice([0, 1, 2, rng.randint(3, 258), rng.randint(3, 258), rng.randint(259, 31999)]) for _ in range(6)]
        assert library.decode(some) == codec.decode(np.array(some))


def test_workers_forget_words_after_each_task(monkeypatch):
    with open(PIECES, "rb") as f:
        codec = sentencepiece_codec.PieceCodec(f.read())
    monkeypatch.setattr(sentencepiece_codec, "_codec", lambda name: codec)
    with sentencepiece_codec._task_codec("any") as used:
        first = used.encode(["some invented words"])[0].tolist()
        assert len(codec.words) == 3
    assert len(codec.words) == 0
    assert codec.encode(["some invented words"])[0].tolist() == first


def test_store_gives_back_all_ids_in_order(spark, docs, rows):
    folder = work_folder(spark, "test_store")
    path = tokenizer("word_bpe_49k.json")
    token_store.write_store(docs, path, f"{folder}/store", f"{folder}/work")
    library, start, want = Tokenizer.from_file(path), 0, []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        want.append((doc_id, start, len(ids), crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    got = token_store.read_store(spark, f"{folder}/store").drop("ids").collect()
    assert sorted(map(tuple, got), key=lambda r: r[1]) == want


def test_words_equal_the_tokenizers_library():
    path = tokenizer("word_bpe_49k.json")
    library, words = Tokenizer.from_file(path), token_store.WordTokenizer(path)
    assert words.letters
    rng = random.Random(2)
    parts = [*"abSTéÉßÿµσΣ1.,'!<|>*\u0301\u0338\x01\t \n", "'s", "'re", "The", "the", "<|endoftext|>", "<|startoftext|>", "  "]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    texts += ["", "don't say 'street'", "<|endoftext", "x<|endoftext|>y", "ÀÖØ×÷öø...", "end.\x01"]
    for i in range(0, len(texts), 500):
        ids, bounds = words.encode(texts[i : i + 500])
        for text, a, b in zip(texts[i : i + 500], bounds[:-1], bounds[1:]):
            assert library.encode(text, add_special_tokens=False).ids == ids[a:b].tolist(), text


def test_packed_ranks_of_every_width():
    ranks = [np.array(r, np.uint32) for r in ([], [0], [255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1], range(9))]
    coded = [token_store.pack(r) for r in ranks]
    control, data = (np.frombuffer(b"".join(c[k] for c in coded), np.uint8) for k in (0, 1))
    back = token_store.unpack(control, data, np.array([len(r) for r in ranks]))
    assert back.tolist() == [int(x) for r in ranks for x in r]


def test_empty_tables(spark, no_docs):
    folder = work_folder(spark, "test_store")
    assert sentencepiece_codec.encode(no_docs, PIECES).count() == 0
    token_store.write_store(no_docs, tokenizer("word_bpe_49k.json"), f"{folder}/store", f"{folder}/work")
    assert token_store.read_store(spark, f"{folder}/store").count() == 0


def test_spellings_of_a_word_share_its_ids():
    path = tokenizer("word_bpe_49k.json")
    library, words = Tokenizer.from_file(path), token_store.WordTokenizer(path)
    texts = [
        "Stone, stone. STONE stone,\nstone.", "Été, été. \nÉTÉ", 'a "stone", or 3, 4. and (stone). Stone... it\'s. ', " , . ,, .. ", "", "µ, ß. ÷, ²,  x",
        "STONE, <|ENDOFTEXT|>, <|endoftext|>, stone", "H̱, T̈. İ, Σ, ΣΑΣ. ", "tab\t, nbsp\xa0, x\x85. y",
    ]
    ids, bounds = words.encode(texts)
    got = [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
    assert got == [library.encode(t, add_special_tokens=False).ids for t in texts]
    words.words.forget()
    words.encode(texts[:1])
    assert set(words.words) <= {"stone", "stone.", ",", "."}
