import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.llm import benchmark_leaks, language_model, near_duplicates, personal_data, toxicity
from feedlens.llm.batches import stored_at
from feedlens.llm.word_hashes import hash_words, shingles

DOC = "doc_id long, text string, score string, word string, id int"


def docs_of(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(key, text, "s", "w", 0) for key, text in rows], DOC)


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


def test_word_hashes_tell_words_apart():
    texts = ["", "a b", " Hello hello\tHELLO x ", "é Ab\x1cc", "one two three four five six", "b a ab ba"]
    hashes, counts = hash_words(texts)
    words = [w for t in texts for w in words_of(t)]
    assert counts.tolist() == [len(words_of(t)) for t in texts]
    assert len(set(zip(words, hashes.tolist()))) == len(set(words)) == len(set(hashes.tolist()))
    assert shingles(hashes, counts)[1].tolist() == [0, 1, 1, 1, 2, 1]


def components(rows):
    """Brute force: compare the shingle sets of all pairs."""
    sets = {}
    for key, text in rows:
        words = words_of(text)
        sets[key] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    least = {key: key for key in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if least[b] < least[a] and both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    least[a], changed = least[b], True
    return {key: (len(sets[key]), least[key]) for key in sets}


def copies(pick, groups=12):
    vocabulary = [f"w{i}" for i in range(300)]
    passage = pick.choices(vocabulary, k=50)
    rows = [(0, None), (1, ""), (2, " \n"), (3, "a b"), (4, "A b"), (5, "a b c")]
    for group in range(groups):
        base = pick.choices(vocabulary, k=pick.randint(5, 80)) + passage * (group % 3 == 0)
        for _ in range(pick.choice([1, 2, 9])):
            text = [pick.choice(vocabulary) if pick.random() < 0.02 else word for word in base]
            rows.append((10 + len(rows) * 7 % 1009, " ".join(text)))
    return rows


def test_near_duplicates_equal_brute_force(spark):
    rows = copies(random.Random(4))
    found = near_duplicates.near_duplicates(docs_of(spark, rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == components(rows)
    assert near_duplicates.near_duplicates(docs_of(spark, [])).count() == 0


def test_near_duplicates_stay_exact_when_all_shingles_count_as_frequent(spark, monkeypatch):
    rows = copies(random.Random(5), groups=30)
    monkeypatch.setattr(near_duplicates, "FREQUENT", 0)
    monkeypatch.setattr(near_duplicates, "SHORT", 40)
    found = near_duplicates.near_duplicates(docs_of(spark, rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == components(rows)


def test_similar_sets_share_a_key_at_any_level_of_frequency():
    pick = np.random.default_rng(3)
    for _ in range(400):
        size = int(pick.integers(1, 400))
        one = pick.integers(0, 1 << 63, size, np.uint64)
        shared = near_duplicates.needed(size)
        other = np.concatenate([one[:shared], pick.integers(0, 1 << 63, int(pick.integers(0, size - shared + 1)), np.uint64)])
        if not near_duplicates.similar(np.sort(one), np.sort(other)):
            continue
        levels = pick.integers(0, 16, 1 << 10).astype(np.uint8) if size % 2 else np.full(1 << 10, 12, np.uint8)
        left = []
        for own in (one, other):
            keys, _, behind = near_duplicates.index_keys(np.sort(own), levels, 10)
            left.append(dict(zip(keys.tolist(), behind.tolist())))
        both = len(set(one.tolist()) & set(other.tolist()))
        assert (any(min(left[0][key], left[1][key]) >= both for key in left[0].keys() & left[1].keys())
                or set(one.tolist()) == set(other.tolist()))
        bitmaps = [near_duplicates.sketch(x) for x in (one, other)]
        assert near_duplicates.may_be_similar(*bitmaps, len(one), len(other))


def base_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m)

    def luhn(number):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+){3}", lambda m: all(int(x) <= 255 for x in m.split("."))),
        ("card", r"[0-9]([ -]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return [(name, m.start(), m.end()) for name, pattern, keep in rules for m in re.finditer(pattern, text or "") if keep(m[0])]


def test_personal_data_spans_equal_plain_searches(spark):
    # Made-up addresses and numbers, whole and damaged.
    parts = ["a@b.c", "_d@e.f", "1.2.3.4", "256.1.1.1", "001.2.3.4", ".5", "4111 1111 1111 1111", "4111111111111112", "-",
             "+1 (555) 123-4567", " ", "😀", "é", "+49 30 1234567", "@", "x.y@z-q.co", "..", "12", "\n", "+", "("]
    pick = random.Random(3)
    rows = [(i, "".join(pick.choice(parts) for _ in range(pick.randint(0, 12)))) for i in range(1500)]
    rows += [(9000, None), (9001, "a" * 100_000 + "@"), (9002, "1." * 30_000)]
    found = personal_data.find_personal_data(docs_of(spark, rows), kinds=personal_data.BASE_KINDS).collect()
    assert {r.doc_id: [(s.kind, s.start, s.end) for s in r.personal_data] for r in found} == {
        key: base_spans(text) for key, text in rows}


def test_checksums_context_and_masking(spark):
    # Made-up account and security numbers.
    texts = ["account DE89 3704 0044 0532 0130 00 open", "account DE88 3704 0044 0532 0130 00 open", "ssn 123-45-6789",
             "part 123-45-6789", "mail me@x.org, 10.0.0.1"]
    found = personal_data.find_personal_data(docs_of(spark, list(enumerate(texts))))
    masked = found.select("doc_id", personal_data.redacted(found.text, found.personal_data).alias("text")).collect()
    assert [r.text for r in sorted(masked)] == ["account [IBAN] open", texts[1], "ssn [SSN]", texts[3], "mail [EMAIL], [IP]"]


def test_search_finds_all_items_above_the_score():
    pick = random.Random(5)
    texts = [" ".join(pick.choices([f"w{i}" for i in range(60)], k=pick.randint(3, 40))) for _ in range(300)]
    index = benchmark_leaks.ItemIndex(range(300), texts)
    for text in texts[:100]:
        own = index.terms(shingles(*hash_words([text]), benchmark_leaks.TERM_WORDS)[0])
        terms = sorted({*own[::pick.choice([1, 2])].tolist(), *pick.sample(range(len(index.words)), 20)})
        scores = defaultdict(float)
        for term in terms:
            for item, impact in zip(*index.postings[term][:2]):
                scores[item] += impact
        assert {i for i, s in scores.items() if s >= benchmark_leaks.MIN_SCORE + 1e-9} <= {i for i, _ in index.search(terms)}


def test_leaks_are_found_in_long_texts_and_clean_texts_are_not(spark):
    pick = random.Random(6)
    text = lambda size: " ".join(pick.choices([f"w{i}" for i in range(500)], k=size))
    items = [(7, text(40)), (8, text(15)), (9, None), (None, "x"), (10, "")]
    rows = [(1, f"{text(900)} {items[0][1].upper()} {text(90)}"), (2, text(1000)), (3, None), (4, ""), (5, items[1][1])]
    found = benchmark_leaks.mark_leaks(docs_of(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: [x.item_id for x in r.leaks] for r in found.collect()} == {1: [7], 2: [], 3: [], 4: [], 5: [8]}


def test_items_longer_than_a_passage_are_found(spark):
    pick = random.Random(9)
    text = lambda size: " ".join(pick.choices([f"w{i}" for i in range(500)], k=size))
    items = [(1, text(400)), (2, text(97)), (3, text(98)), (4, text(2000))]
    rows = [(key, f"{text(130 + key)} {item} {text(90)}") for key, item in items]
    rows += [(5, text(3000)), (6, " ".join(items[0][1].split()[:150]))]
    found = benchmark_leaks.mark_leaks(docs_of(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: [(x.item_id, x.question, x.answer) for x in r.leaks] for r in found.collect()} == {
        **{key: [(key, 1.0, 1.0)] for key, _ in items}, 5: [], 6: []}


def test_items_shorter_than_a_run_are_found_as_a_whole(spark):
    items = [(1, "blue whale song"), (2, "Rare stone"), (3, "alone")]
    rows = [(1, "they heard a Blue whale song there"), (2, "a blue whale sang a song"), (3, "rare stone"),
            (4, "not alone here"), (5, "alone"), (6, "one rare stone and a blue whale song too")]
    found = benchmark_leaks.mark_leaks(docs_of(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: [x.item_id for x in r.leaks] for r in found.collect()} == {
        1: [1], 2: [], 3: [2], 4: [], 5: [3], 6: [1, 2]}


def test_account_numbers_end_before_other_capitals(spark):
    # Made-up account numbers with right checksums.
    texts = ["AT61 1904 3002 3457 3201 BANK", "NO9386011117947 ABC", "GB82 WEST 1234 5698 7654 32 OK"]
    found = personal_data.find_personal_data(docs_of(spark, list(enumerate(texts)))).collect()
    assert {r.text: [(x.start, x.end) for x in r.personal_data if x.kind == "iban"] for r in found} == {
        texts[0]: [(0, 24)], texts[1]: [(0, 15)], texts[2]: [(0, 27)]}


def test_toxicity_separates_held_out_texts(spark):
    # Made-up texts; the insults are the signal to learn.
    pick = random.Random(7)
    text = lambda bad: " ".join(pick.choices([f"w{chr(97 + i)}" for i in range(26)], k=40) + ["idiot", "moron"] * bad)
    rows = [(i, text(i % 5 == 0)) for i in range(900)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)] + [(1000, 1), (None, 1), (3, None)], "doc_id long, toxic int")
    docs = docs_of(spark, [*rows, (2000, None), (2001, "")])
    model = toxicity.train(docs, labels)
    found = {r.doc_id: r.p for r in docs.select("doc_id", toxicity.toxicity(docs.text, model).alias("p")).collect()}
    assert all((found[i] >= toxicity.REJECT_SCORE) == (i % 5 == 0) for i in range(600, 900))
    assert found[2000] == found[2001] < 0.5
    assert toxicity.train(docs, labels.limit(0)).bias == 0.0


@pytest.fixture(scope="module")
def scored(spark):
    # Words in "a" and in "n" take turns, so the word before tells something about the next.
    pick = random.Random(8)
    rows = [(i, " ".join(f"w{int(pick.paretovariate(0.9)) % 400}{'an'[n % 2]}" for n in range(60))) for i in range(200)]
    rows += [(900, None), (901, ""), (902, "New new words")]
    docs = docs_of(spark, rows)
    return rows, language_model.score_texts(docs, docs.doc_id % 4 != 2).collect()


def test_base_scores_equal_brute_force(scored):
    rows, found = scored
    tokens = {key: [*words_of(text), None] for key, text in rows}
    counts = Counter(w for key, words in tokens.items() if key % 4 != 2 for w in words)
    total = sum(counts.values())
    assert len(found) == len(rows)
    for row in found:
        words = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))


def test_scores_move_texts_to_the_model_and_keep_odd_rows(spark):
    docs = docs_of(spark, [(1, "a b a b"), (1, "a b a b"), (None, "a b a b"), (2, None), (3, "")])
    found = language_model.score_texts(docs, F.lit(True))
    # Only what the texts look up is shuffled by part; the stored model is read where it lies.
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(part#") == 1
    rows = found.collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens) for r in rows) == \
        [(0, 5, 5, 17), (1, 5, 5, 17), (1, 5, 5, 17), (2, 1, 1, 17), (3, 1, 1, 17)]
    assert len({round(r.score, 6) for r in rows if r.n_tokens == 5}) == 1
    assert language_model.score_texts(docs.limit(0), F.lit(True)).collect() == []


def test_stored_parts_are_not_shuffled_to_meet_other_rows(spark, scratch):
    rows = spark.range(40).selectExpr("cast(id % 5 as int) part", "id")
    parts = stored_at(rows, f"{scratch}/parts", 5)
    others = spark.range(3, 9).selectExpr("cast(id as int) part").groupBy("part")
    met = parts.groupBy("part").cogroup(others).applyInPandas(lambda own, other: own.assign(others=len(other)), "part int, id long, others int")
    assert met._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted(met.collect()) == [(i % 5, i, int(i % 5 > 2)) for i in sorted(range(40), key=lambda i: (i % 5, i))]
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("parts_")]


def test_model_beats_word_frequencies_on_held_out_texts(scored):
    held_out = [r for r in scored[1] if r.doc_id % 4 == 2 and r.doc_id < 900]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_the_word_before_tells_the_next(spark, monkeypatch):
    # All words end alike, and each has one word that follows it nearly always.
    monkeypatch.setattr(language_model, "PART_BYTES", 1 << 14)
    monkeypatch.setattr(language_model, "SPREAD", 4)
    pick = random.Random(10)
    after = pick.sample(range(300), 300)

    def text():
        word = pick.randrange(300)
        for _ in range(60):
            yield f"w{word}x"
            word = after[word] if pick.random() < 0.9 else pick.randrange(300)

    docs = docs_of(spark, [(i, " ".join(text())) for i in range(400)])
    held_out = [r for r in language_model.score_texts(docs, docs.doc_id % 4 != 2).collect() if r.doc_id % 4 == 2]
    tokens = sum(r.n_tokens for r in held_out)
    assert sum(r.base_score for r in held_out) / tokens < -2.3
    assert -0.8 < sum(r.score for r in held_out) / tokens < -0.3
