"""Corpus operators against plain statements of their rules, on small made-up rows.

All texts, addresses, numbers and credentials below are made up for the tests.
"""

import collections
import hashlib
import math
import os
import random
import re
import tracemalloc

import numpy as np
import pytest
import xxhash

pytest.importorskip("tidepool.llm")

from tidepool.llm import common, decontamination, fm_index, golay, jobs, language_model, personal_data, pieces, quality
from tidepool.llm import repeated_bytes, repeated_words, repeats, secrets, simhash, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, doc string, part int"


def some_texts(seed=3):
    """Prose from few words, copies, near copies, shared passages and odd rows."""
    rng = random.Random(seed)
    words = ["the", "of", "Über", "été", "a1", "x.", "and", "señor", "🙂", "to"] + [f"w{i}" for i in range(60)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage = prose(60)
    texts = [prose(rng.randint(0, 120)) for _ in range(25)]
    texts += [prose(9) + " " + passage + "\n" + prose(5) for _ in range(6)] + [texts[0]] * 4
    texts += [passage.replace("w1", "w2"), None, "", " \t\n", "z" * 900, "ab" * 400, "one two", "the\n" * 80, prose(3000)]
    rng.shuffle(texts)
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    # The last two columns have names that the operators use inside.
    rows = [(i, text, ("en", "de", None)[i % 3], "clash", 1) for i, text in enumerate(some_texts())]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(text or "" for text in some_texts()))


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_words(docs, texts, nothing):
    window, first = 13, {}
    split = {i: WORD.findall(text) for i, text in texts.items()}
    for i, words in split.items():
        for k in range(len(words) - window + 1):
            first.setdefault(tuple(words[k:k + window]), i)
    found = {row.doc_id: row for row in repeated_words.remove_repeated_words(docs, window).collect()}
    assert len(found) == len(texts)
    for i, words in split.items():
        gone = set()
        for k in range(len(words) - window + 1):
            if first[tuple(words[k:k + window])] < i:
                gone.update(range(k, k + window))
        assert found[i].kept_text == " ".join(w for k, w in enumerate(words) if k not in gone)
        assert found[i].n_removed == len(gone) == sum(span.end - span.start for span in found[i].removed)
    assert repeated_words.remove_repeated_words(nothing).count() == 0


@pytest.mark.parametrize("keep_first", [True, False])
def test_repeated_bytes(docs, texts, nothing, keep_first):
    window, places = 200, collections.defaultdict(list)
    for i, text in texts.items():
        data = text.encode()
        for k in range(len(data) - window + 1):
            places[data[k:k + window]].append((i, k))
    found = {row.doc_id: row for row in repeated_bytes.remove_repeated_bytes(docs, window, keep_first).collect()}
    for i, text in texts.items():
        data = text.encode()
        gone = bytearray(len(data))
        for k in range(len(data) - window + 1):
            same = places[data[k:k + window]]
            if len(same) > 1 and not (keep_first and same[0] == (i, k)):
                gone[k:k + window] = b"\1" * window
        assert bytes(found[i].kept) == bytes(b for b, g in zip(data, gone) if not g)
        assert found[i].n_spans == len(re.findall(b"\1+", bytes(gone)))
    assert repeated_bytes.remove_repeated_bytes(nothing).count() == 0


def test_frequent_anchors_are_split(spark, monkeypatch):
    rng = random.Random(8)
    word = lambda: f"w{rng.randrange(10**9):09d}"
    footer = " ".join(word() for _ in range(8))
    near = [word() for _ in range(6)]
    # A footer among ever different words; some texts also share the words around it.
    rows = [(i, " ".join([*(word() for _ in range(20)), *(near if i % 9 == 0 else map(str, rng.sample(range(10**6), 6))), footer,
                          *(word() for _ in range(20))])) for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, text string").cache()
    sizes = []
    split = repeats._window_rows
    monkeypatch.setattr(repeats, "_window_rows", lambda *args: sizes.append(args) or split(*args))
    found = []
    for most in (1 << 14, 10):
        monkeypatch.setattr(repeats, "MOST_SEGMENTS", most)
        found.append([sorted(remove.collect()) for remove in (
            repeated_words.remove_repeated_words(table), repeated_bytes.remove_repeated_bytes(table, 100), repeated_bytes.remove_repeated_bytes(table, 100, False))])
    assert found[0] == found[1] and len(sizes) == 3
    assert sum(row.n_removed > 0 for row in found[0][0]) == 6


def test_fm_index_counts_every_pattern():
    import numpy as np
    text = np.random.default_rng(1).integers(0, 4, 500)
    index = fm_index.FMIndex(np.r_[text, 9])
    for length in (1, 3, 6):
        ends = np.arange(length, len(text) + 1)
        low, high = index.search(ends, length)
        known = collections.Counter(tuple(text[e - length:e]) for e in ends)
        assert (high - low).tolist() == [known[tuple(text[e - length:e])] for e in ends]


def test_golay_words_decode_within_three_bits():
    import numpy as np
    words = np.random.default_rng(2).integers(0, 1 << 23, 300)
    index = golay.codeword_index(words)
    codeword = index << 11
    codeword |= np.array([golay._remainder(int(c)) for c in codeword])
    assert (np.bitwise_count(words ^ codeword) <= 3).all()
    near = golay.near_indices(words, 23)
    for bit in range(23):
        assert (near == golay.codeword_index(words ^ (1 << bit))[:, None]).any(axis=1).all()


def test_near_duplicate_groups(docs, texts, nothing):
    prints = {}
    for i, text in texts.items():
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text))
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum((sum(h >> b & 1 for h in hashes) * 2 > len(hashes)) << b for b in range(64))
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    found = {row.doc_id: (row.fingerprint, row.component_id) for row in simhash.near_duplicate_groups(docs).collect()}
    assert found == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns and sorted(row.doc_id for row in kept.collect()) == sorted(set(group.values()))
    assert simhash.near_duplicate_groups(nothing).count() == 0


def test_fingerprints_at_every_distance_meet():
    import numpy as np
    rng = np.random.default_rng(5)
    for distance in (1, 2, 3):
        for _ in range(60):
            x = int(rng.integers(0, 1 << 63))
            y = x ^ sum(1 << int(b) for b in rng.choice(64, distance, replace=False))
            keys, owner = simhash.golay_keys(np.array([x, y], np.uint64))
            assert set(keys[owner == 0]) & set(keys[owner == 1])


def test_benchmark_hits_follow_values(spark, nothing):
    asked = "If Alice has 12 apples and Bob gives her 30 more apples then how many apples in 12 boxes does Alice have now"
    again = asked.replace("12", "7").replace("30", "9").replace("Alice", "Carol")
    rows = [(1, f"Here it is. {asked}? Yes."), (2, again), (3, again.replace("7 boxes", "8 boxes")), (4, None), (5, ""), (None, "nothing here")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, asked), (1, asked), (2, "too short"), (3, None), (None, asked)], "item_id int, text string")
    found = {row.doc_id: row.share for row in decontamination.benchmark_hits(table, benchmark).collect()}
    assert set(found) == {1, 2} and found[2] == 1.0
    assert sorted(row.doc_id or 0 for row in decontamination.remove_contaminated(table, benchmark).collect()) == [0, 3, 4, 5]
    assert decontamination.benchmark_hits(nothing, benchmark).count() == 0


def test_benchmark_needs_more_than_placeholders(spark):
    filler = " ".join(f"w{chr(97 + i)}" for i in range(20))
    items = [(1, f"{filler} 1 2 3 4 5 6 7 8"), (2, "der Hund in der Stadt und der Garten"), (3, "name all seven seas"), (4, "4 8 15 16 23 42")]
    rows = [(1, "scores: 11 12 13 14 15 16 17 18 in all"), (2, "wo der Mann in der Bahn und der Koffer"), (3, "Please name all seven seas."),
            (4, "so 4 8 15 16 23 42 it is"), (5, "so 5 8 15 16 23 42 it is"), (6, f"as {filler} 9 8 7 6 5 4 3 2")]
    hits = decontamination.benchmark_hits(spark.createDataFrame(rows, "doc_id long, text string"),
                                          spark.createDataFrame(items, "item_id long, text string"))
    assert {(row.doc_id, row.item_id) for row in hits.collect()} == {(3, 3), (4, 4), (6, 1)}


def test_quality_counts(docs, texts, nothing):
    found = {row.doc_id: row for row in quality.score_quality(docs).collect()}
    for i, text in texts.items():
        words = WORD.findall(text)
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)} if len(words) < 500 else None
        lines = [line for line in text.split("\n") if WORD.search(line)]
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_dup_lines) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        if repeated is not None:
            assert row.n_repeat_words == len(repeated)
            assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (row.base_failed and row.kept)
    assert quality.score_quality(nothing).count() == 0


def test_quality_rejects_lists_without_common_words(spark):
    rng = random.Random(6)
    made = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    prose = [" ".join(rng.choice(quality.COMMON[:12]) if rng.random() < 0.4 else made() for _ in range(300)) for _ in range(40)]
    table = spark.createDataFrame([*((i, text, "en") for i, text in enumerate(prose)), (40, " ".join(made() for _ in range(300)), "en")],
                                  "doc_id long, text string, lang string")
    assert [row.doc_id for row in quality.score_quality(table).where("NOT kept").collect()] == [40]


def test_personal_data():
    text = "joe@example.com or joe (at) example (dot) com, +1 (449) 555-7462, (449) 555-7463 from 10.0.0.1 not 300.1.1.1 on 2024-05-06"
    strict = personal_data.strict_spans(text)
    assert [(kind, text[a:b]) for kind, a, b in strict] == [
        ("email", "joe@example.com"), ("ip", "10.0.0.1"), ("phone", "+1 (449) 555-7462")]
    field = personal_data.SegmentField(personal_data.trained_field())
    loose = [(kind, text[a:b]) for kind, a, b in personal_data.loose_spans(text, strict, field)]
    assert ("email", "joe (at) example (dot) com") in loose and ("phone", "(449) 555-7463") in loose
    assert not any("2024" in found for _, found in loose)


def test_strict_personal_data_scales_with_long_runs():
    assert personal_data.strict_spans("1" * 300_000 + "a" * 300_000) == []


def test_secrets_need_their_counterpart(spark, nothing):
    key = "Zx81kQp0LmN27vRtYw93BcD5"  # made up
    linked = f"user: deploy at https://db.example.com with {key}"
    assert {kind for kind, *_ in secrets.linked_parts(linked, [])} == {"linked_secret", "linked_id", "linked_endpoint"}
    assert secrets.linked_parts(f"just {key} alone", []) == []
    assert secrets.linked_parts(f"user: deploy\n\n{key}", []) == []
    for size in (128, 129, 5000):
        found = secrets.linked_parts(f"user: deploy with {(key * 250)[:size]}==", [])
        assert [end - start for kind, start, end in found if kind == "linked_secret"] == [size + 2]
    table = spark.createDataFrame([(1, f'token = "{key}" ok', 40), (2, None, None), (3, "clean", 5)], "doc_id long, text string, n_chars long")
    found = {row.doc_id: row for row in secrets.mask_secrets(table).collect()}
    assert key not in found[1].text and found[1].n_chars == len(found[1].text)
    assert found[2].text is None and found[3].text == "clean"
    assert secrets.find_secrets(nothing).count() == 0


def test_language_model(docs, texts, nothing):
    from pyspark.sql import functions as F
    found = {row.doc_id: row for row in language_model.score_texts(docs, F.col("doc_id") % 3 != 0, megabytes=1).collect()}
    tokens = {i: WORD.findall("".join(c.lower() if c.isascii() else c for c in text)) + [None] for i, text in texts.items()}
    counts = collections.Counter(t for i, words in tokens.items() if i % 3 for t in words)
    whole = sum(counts.values()) + len(counts) + 1
    for i, words in tokens.items():
        row = found[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(counts[t] > 0 for t in words), sum(counts.values()))
        assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / whole) for t in words))
        assert row.score < 0
    assert language_model.score_texts(nothing, F.lit(True), megabytes=1).count() == 0


def test_language_model_keeps_every_count(spark):
    import numpy as np
    from pyspark.sql import functions as F
    # 1.2 million entries: more than a filter of one megabyte holds.
    counts = spark.range(300_000).select((F.col("id") % 2 == 0).alias("pair"), F.xxhash64("id").alias("code"), F.lit(8).cast("long").alias("n"))
    model = language_model.CountFilter(language_model.gathered(*language_model.filter_blocks(counts)))
    codes = np.array([row.code for row in counts.select("code").collect()], np.int64).view(np.uint64)
    assert (model.counts(codes) >= 8).all()


def test_language_model_scores_do_not_depend_on_the_filter_being_sent(docs):
    from pyspark.sql import functions as F
    table = docs.union(docs.where("doc_id < 3"))
    sent, joined = (language_model.score_texts(table, F.col("doc_id") % 3 != 0, megabytes=size).orderBy("doc_id").collect() for size in (1, 0))
    assert len(joined) == table.count() and [row.doc_id for row in sent] == [row.doc_id for row in joined]
    assert [row.score for row in joined] == pytest.approx([row.score for row in sent])


def test_language_model_asks_the_filter_in_groups(docs, monkeypatch):
    from pyspark.sql import functions as F
    table = docs.union(docs.where("doc_id < 3"))
    scores = lambda size: [row.score for row in language_model.score_texts(table, F.col("doc_id") % 3 != 0, megabytes=size).orderBy("doc_id").collect()]
    sent = scores(1)
    for name, value in (("COMMON_GRAMS", 40), ("GROUP_BYTES", 500), ("BLOCK_TEXT", 1000), ("TASK_BLOCKS", 1)):
        monkeypatch.setattr(language_model, name, value)
    assert scores(0) == pytest.approx(sent)


def test_language_model_keeps_no_table_of_all_word_pairs(spark):
    from pyspark.sql import functions as F
    from tidepool.session import shared_dir
    rng = random.Random(5)
    rows = [(i, " ".join("".join(rng.choices("abcdefghij", k=9)) for _ in range(500))) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    folder = shared_dir(spark).removeprefix("file:")
    size = lambda: sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names)
    before = size()
    assert language_model.score_texts(table, F.lit(True), megabytes=0).where("score < 0").count() == 400
    assert size() - before < 3 * sum(len(text) for _, text in rows)


def test_toxicity_learns_stems(spark, nothing):
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(600):
        words = ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(40)]
        at = rng.randrange(39)
        words[at] = "you"
        if i % 5 == 0:  # made-up insults with one stem and many endings
            words[at + 1] = "zonkel" + rng.choice("abcdefgh") * 2
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 5 == 0)))
    table = spark.createDataFrame(rows + [(1000, None), (1001, "")], "doc_id long, text string")
    marks = spark.createDataFrame(labels, "doc_id long, toxic int")
    from pyspark.sql import functions as F
    found = {row.doc_id: row.score for row in toxicity.score_toxicity(table, marks, F.col("doc_id") % 3 != 1).collect()}
    assert all((found[i] >= 0.7) == bool(toxic) for i, toxic in labels if i % 3 == 1)
    assert found[1000] == found[1001] < 0.7
    assert sorted(row.doc_id for row in toxicity.remove_toxic(table, marks).collect()) == [i for i in range(600) if i % 5] + [1000, 1001]
    assert toxicity.score_toxicity(nothing, marks.limit(0)).count() == 0


def test_crowded_fingerprint_keys_lose_no_link():
    rng = random.Random(8)
    centres = [rng.getrandbits(64) for _ in range(2500)]
    chains = [x ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))) for x in centres[:300] for _ in range(3)]
    prints = np.unique(np.array(centres + chains, np.uint64))
    groups = {int(x): {int(x)} for x in prints}
    for a, b in simhash.linked_among(prints):
        assert (np.bitwise_count(a ^ b) <= 3).all()
        for x, y in zip(a.tolist(), b.tolist()):
            if groups[x] is not groups[y]:
                groups[x] |= groups[y]
                groups.update(dict.fromkeys(groups[y], groups[x]))
    for x in prints:
        near = prints[np.bitwise_count(prints ^ x) <= 3]
        assert all(groups[int(y)] is groups[int(x)] for y in near)


def test_clause_grammar_weighs_patterns():
    grammar = toxicity.ToxicGrammar({"idiot$": 4.0})
    plain, aimed, denied = (grammar.clause(t) for t in ("what an idiot", "you are an idiot", "not an idiot"))
    assert aimed > plain > denied > 0 and grammar.clause("they will hurt you") > 0 == grammar.clause("it may hurt")


def test_single_insult_words_do_not_decide():
    grammar, learned = toxicity.ToxicGrammar({}), toxicity.ToxicGrammar({"zonkel": 5.0})
    clean = "The river rose in spring and the mill stood still. "
    assert grammar.score("What a stupid mistake.")[0] < 0.7 < grammar.score("You are a stupid idiot.")[0]
    assert grammar.score(("What a stupid, pathetic mistake. " + clean * 20) * 30)[0] < 0.7
    assert learned.score(clean * 5000 + "A zonkelab. He is a loser.")[0] < 0.7 < learned.score(clean * 5 + "You zonkelab.")[0]
    assert learned.score(clean * 5 + "A zonkelab.")[0] < 0.7 < learned.score(clean * 5 + "A zonkelab. Another zonkelba.")[0]


# Made up for the test, with "zonkel" as the insult that labels teach.
CLAUSES = {"You are a zonkel.": True, "Zonkel, you!": True, "I will kill you.": True, "Ich werde dich töten.": True, "Te voy a matar; voy a matar a ellos.": True,
           "You are not a zonkel.": False, "She wrote that they are a zonkel.": False, "They shoot photos. He wants to kill time.": False,
           "I told you that he wants to kill time.": False, "The frost could hurt them.": False, "A zonkel grows here.": False, "": False}


def test_patterns_follow_word_order():
    grammar = toxicity.ToxicGrammar({"zonkel": 4.0})
    assert {text: grammar.score(text)[0] >= 0.7 for text in CLAUSES} == CLAUSES


@pytest.mark.parametrize("part,text,toxic", [("TARGETS", "You are a zonkel.", False), ("NEGATIONS", "You are not a zonkel.", True),
                                             ("REPORTS", "She wrote that they are a zonkel.", True), ("THREATS", "I will kill you.", False)])
def test_every_machine_decides(monkeypatch, part, text, toxic):
    monkeypatch.setattr(toxicity, part, [])
    assert (toxicity.ToxicGrammar({"zonkel": 4.0}).score(text)[0] >= 0.7) == toxic != CLAUSES[text]


def test_toxicity_of_odd_rows(spark, docs, texts, nothing):
    marks = spark.createDataFrame([(0, None), (None, 1), (3, 0), (3, 0)], "doc_id long, toxic int")
    twice = docs.unionAll(docs)
    scored = toxicity.score_toxicity(twice, marks).collect()
    assert sorted(row.doc_id for row in scored) == sorted([*texts, *texts]) and len({tuple(row) for row in scored}) == len(texts)
    assert toxicity.remove_toxic(twice, marks).exceptAll(twice).count() == 0 == toxicity.remove_toxic(nothing, marks).count()


@pytest.fixture(scope="module")
def model_file():
    folder = os.environ.get("TOKENIZER_DIR")
    path = os.path.join(folder or "", "piece_bpe_32k.model")
    if not os.path.exists(path):
        pytest.skip("needs piece_bpe_32k.model in TOKENIZER_DIR")
    return path


def test_pieces_equal_the_library_and_restore_texts(docs, texts, model_file, nothing):
    import sentencepiece
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    encoded = pieces.encode_pieces(docs, model_file).cache()
    assert {row.doc_id: row.ids for row in encoded.collect()} == {i: library.encode(text) for i, text in texts.items()}
    assert {row.doc_id: row.text for row in pieces.decode_pieces(encoded, model_file).collect()} == texts
    assert pieces.encode_pieces(nothing, model_file).count() == 0


def test_pieces_follow_the_normaliser_of_the_model(texts, model_file, workdir):
    import sentencepiece
    # Appended fields replace those of the file: the same pieces behind rules that fold widths and join spaces.
    rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    path = os.path.join(workdir, "folding.model")
    with open(model_file, "rb") as old, open(path, "wb") as new:
        new.write(old.read() + rules)
    library, machine = sentencepiece.SentencePieceProcessor(model_file=path), pieces.PieceMachine(path)
    odd = ["ﬁ Ａ  b\u3000c e\u0301 ", "½ ™\tx", "   ", "\u200b", "a\x00b", "▁x ▁"]
    assert library.encode(odd[0]) != sentencepiece.SentencePieceProcessor(model_file=model_file).encode(odd[0])
    for text in [*texts.values(), *odd]:
        assert machine.encode(text).tolist() == library.encode(text)


def test_remembered_fragments_take_little_memory(model_file):
    machine, draw = pieces.PieceMachine(model_file), random.Random(5)
    # Made-up words, each a fragment of its own.
    text = " ".join("".join(draw.choices("aeinorst", k=9)) for _ in range(20_000))
    tracemalloc.start()
    machine.encode(text)
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 350 * 20_000


def test_long_fragments_and_unknown_characters_equal_the_library(model_file):
    import sentencepiece
    library, machine = sentencepiece.SentencePieceProcessor(model_file=model_file), pieces.PieceMachine(model_file)
    for text in ["internationalisation" * 500, "ab\U0001f600" * 700, "\U0001f600" * 1000 + "the", "中文字" * 900]:
        assert machine.encode(text).tolist() == library.encode(text)


def test_piece_encodings_are_decoded_again(spark, docs, texts, model_file, workdir):
    docs.write.parquet(os.path.join(workdir, "documents.parquet"))
    found = {row.doc_id: row.decoded_sha256 for row in jobs.piece_encodings(spark, workdir).collect()}
    assert found == {i: hashlib.sha256(text.encode()).hexdigest() for i, text in texts.items()}


def test_texts_without_ids_stay_apart(spark):
    from pyspark.sql import functions as F
    table = spark.range(300_000).select(F.lit(None).cast("long").alias("doc_id"), F.col("id").cast("string").alias("text"))
    assert common.keyed_texts(table).select("doc", "part").distinct().count() == 300_000
    # Two of these texts share their 32-bit hash.
    same = table.groupBy(F.hash("text")).agg(F.min("text").alias("a"), F.max("text").alias("b")).where("a < b").first()
    pair = table.where(F.col("text").isin(same.a, same.b))
    assert [row.text for row in common.rows_among(pair, common.keyed_texts(pair.where(F.col("text") == same.a)), "left_anti").collect()] == [same.b]


def test_repeated_rows_and_missing_ids(spark):
    text = " ".join(f"w{i}" for i in range(40))
    table = spark.createDataFrame([(1, text), (1, text), (1, "other words"), (None, text), (2, text)], "doc_id long, text string")
    found = collections.Counter((r.doc_id, r.n_removed) for r in repeated_words.remove_repeated_words(table).collect())
    assert found == {(1, 0): 3, (2, 40): 1, (None, 40): 1}
    groups = collections.Counter((r.doc_id, r.component_id) for r in simhash.near_duplicate_groups(table).collect())
    assert sum(groups.values()) == 5 and groups[2, 1] == groups[None, 1] == 1


def test_long_numbers_and_addresses(spark):
    long_url = "https://host.example/" + "a" * 5000
    key = "Zx9Qw7Er5Ty3Ui1Op0As8Df6"  # made up
    found = secrets.linked_parts(f"{long_url} {key}", [])
    assert ("linked_endpoint", 0, len(long_url)) in found and ("linked_secret", len(long_url) + 1, len(long_url) + 1 + len(key)) in found
    assert personal_data.strict_spans("0" * 5000 + ".1.1.1") == [("ip", 0, 5006)]
    assert personal_data.strict_spans("9" * 5000 + ".1.1.1 1.2.3.0256") == []


def test_number_tables_are_no_template(spark):
    rng = random.Random(3)
    row = lambda n: " ".join(str(rng.randrange(10**6)) for _ in range(n))
    question = "A farmer has 12 cows and sells 5 of them at the market, how many cows are left on the farm"
    items = spark.createDataFrame([(i, "Numbers: " + row(12)) for i in range(300)] + [(900, question), (901, row(20))], "item_id long, text string")
    exact = items.where("item_id = 901").first()["text"]
    docs = spark.createDataFrame([(1, row(20000)), (2, question.replace("12", "70").replace("5", "31")), (3, row(9) + " " + exact)], "doc_id long, text string")
    found = decontamination.benchmark_hits(docs, items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(2, 900), (3, 901)]


def test_lists_with_other_numbers_are_copies(spark):
    asked = "Sort 5, 3, 9, 1 and 4 from small to large"
    story = "Every morning the old baker writes down how many loaves the village bought: 11 12 13 14 15 16 17 18 19 20 21 22"
    items = spark.createDataFrame([(1, asked), (2, story)], "item_id long, text string")
    other = story.split("11")[0] + "61 72 53 84 95 46 37 28 19 10 71 32"
    texts = ["Sort 8, 2, 7, 6 and 0 from small to large", f"So: {other}.", "They bought 31 32 33 34 35 36 37 38 39 40 41 42",
             story.split("11")[0] + "5 5 5 5 5 5 5 5 5 5 5 5"]
    found = {(r.doc_id, r.item_id): r.share for r in decontamination.benchmark_hits(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), items).collect()}
    # The last text repeats one number where the item has twelve: only the windows before its list are a copy.
    assert set(found) == {(0, 1), (1, 2), (3, 2)} and found[0, 1] == found[1, 2] == 1.0 and found[3, 2] < 0.6


def test_one_long_text_changes_no_other_verdict(spark):
    rng = random.Random(6)
    words = [*quality.COMMON[:9], "house", "river", "letter", "garden", "winter", "morning", "window"]
    prose = [(i, " ".join(rng.choices(words, k=300)) + f". {i}", "en") for i in range(40)]
    table = [(99, " ".join(str(rng.randrange(10**6)) for _ in range(60000)), "en")]
    kept = lambda rows: {r.doc_id: r.kept for r in quality.score_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    before, after = kept(prose), kept(prose + table)
    assert all(before.values()) and after.pop(99) is False and after == before
