"""Near duplicates, decontamination, languages, surrogates and mixing against
brute force over small tables."""

import itertools
import random
import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import documents, odd_documents, rows
from tickframe.llm import near_duplicates
from tickframe.llm.decontamination import leak_report
from tickframe.llm.language import codewords, identify, learn_languages
from tickframe.llm.mixing import mix_sources, mixed_documents
from tickframe.llm.near_duplicates import _pairs_across_groups, drop_near_duplicates, near_duplicate_groups
from tickframe.llm.phrase_index import PhraseIndex
from tickframe.llm.surrogates import assign_surrogates, replace_private_data


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def grouped_by_brute_force(sets, percent):
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        shared = len(sets[a] & sets[b])
        if 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return group


def test_near_copies_meet_among_documents_on_one_template(spark):
    rng = random.Random(8)
    words = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    template, texts = words(150), []
    for _ in range(250):
        common = words(9)
        texts += [" ".join(template + common + words(13)) for _ in range(2)]
    rng.shuffle(texts)
    group = grouped_by_brute_force([shingles(t, 4) for t in texts], 80)
    assert len(set(group)) == 250
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicate_groups(docs, 4, 80).collect()}
    assert found == dict(enumerate(group))


def test_groups_equal_pairwise_comparison(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(12):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.randrange(3, 120))]
        for _ in range(rng.randrange(1, 8)):
            texts.append(" ".join(words))
            words = [w if rng.random() > 0.015 else "new" for w in words]
    rng.shuffle(texts)
    sets = [shingles(t, 4) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: tuple(r)[1:] for r in near_duplicate_groups(docs, 4, 80).collect()}
    assert found == {i: (len(sets[i]), group[i], group[i] == i) for i in range(len(texts))}


def test_unlike_documents_on_one_template_are_not_paired(spark):
    """Texts just below the threshold, of different lengths, with a few true pairs."""
    rng = random.Random(4)
    words = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    template = words(230)
    own = [template[: rng.choice([190, 210, 230])] + words(29) for _ in range(200)]
    texts = own + [text[:-2] + words(2) for text in own[:15]] + [text + words(45) for text in own[15:30]]
    sets = [shingles(" ".join(t), 4) for t in texts]
    alike = {(a, b) for a, b in itertools.combinations(range(len(texts)), 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    members = spark.createDataFrame([(i, len(s), i) for i, s in enumerate(sets)], "first_id long, n_shingles long, group long")
    found = {tuple(r) for r in _pairs_across_groups(members, docs, 4, 80).collect()}
    assert len(alike) >= 30 and alike <= found and len(found) < 0.1 * len(texts) ** 2 / 2


def test_unlike_texts_under_one_id_stay(spark):
    table = documents(spark, [*rows(["one two three four five six"]), *rows(["six seven eight nine ten"]), *rows(["one two three four five six"])])
    assert sorted(r.text for r in drop_near_duplicates(table).collect()) == ["one two three four five six", "six seven eight nine ten"]


def test_groups_of_odd_rows(spark):
    found = near_duplicate_groups(odd_documents(spark), 4, 80).collect()
    assert len(found) == 14
    by_id = {r.doc_id: r for r in found if r.doc_id}
    assert [by_id[i].component_id for i in range(1, 11)] == [1, 1, 1, 4, 5, 6, 7, 8, 9, 1]
    assert by_id[4].n_shingles == by_id[5].n_shingles == by_id[6].n_shingles == 0 and by_id[7].n_shingles == 1


@pytest.mark.parametrize("seed", range(20))
def test_phrase_index_finds_every_occurrence(seed):
    rng = np.random.default_rng(seed)
    text = np.append(np.tile(rng.integers(0, 4, rng.integers(1, 40)), 2), 0)
    index = PhraseIndex(text, 3, sampling=4)
    for length in (1, 2, 3):
        phrase = rng.integers(1, 4, length)
        low, high = index.search(np.array([[0] * (3 - length) + phrase.tolist()]), np.array([length]))
        expected = [i for i in range(len(text) - length + 1) if (text[i : i + length] == phrase).all()]
        assert sorted(index.locate(np.arange(low[0], high[0]))) == expected


def test_leaks_equal_brute_force(spark):
    rng = random.Random(5)
    words = lambda n: " ".join(rng.choice(["Aa", "b", "c-d", "é", "7"]) for _ in range(n))
    items = [(i, words(rng.choice([0, 2, 6, 7]))) for i in range(6)] + [(6, None)]
    texts = [(i, words(rng.randrange(60))) for i in range(40)] + [(40, None), (40, None)]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(t))
    docs, bench = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in leak_report(docs, bench, window=5).collect()}
    for doc_id, text in texts:
        own, hit, ids = split(text), set(), set()
        for item_id, item in items:
            phrase = split(item)
            for at in range(max(1, len(phrase) - 4) if phrase else 0):
                window = phrase[at : at + 5]
                for i in range(len(own) - len(window) + 1):
                    if own[i : i + len(window)] == window:
                        hit |= set(range(i, i + len(window)))
                        ids.add(item_id)
        digest = sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()
        assert found[doc_id] == (len(own), len(hit), len(ids), digest, bool(hit))


def test_languages_on_held_out_texts(spark):
    rng = random.Random(1)
    stems = {"en": "the and with thing tion".split(), "de": "der und schön keit ung".split(), "fr": "les être que ment eaux".split()}
    texts = [(i, " ".join(rng.choice(stems[lang]) for _ in range(30)), lang) for i, lang in enumerate(list(stems) * 30)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    model = learn_languages(docs.where("doc_id < 60"))
    found = docs.where("doc_id >= 60").select("lang", identify(F.col("text"), model).alias("p")).collect()
    assert all(r.lang == r.p.lang and 0 < r.p.score <= 1 for r in found)
    odd = spark.createDataFrame([(None,), ("",), ("123 ?!",)], "text string")
    assert {r.p.lang for r in odd.select(identify(F.col("text"), model).alias("p")).collect()} == {"und"}
    nothing = learn_languages(docs.where("lang is null"))
    assert docs.select(identify(F.col("text"), nothing).alias("p")).first().p.lang == "und"


def test_a_small_share_of_a_large_language_is_learned(spark):
    texts = spark.range(10_000_000).selectExpr("id doc_id", "'some words' text", "'en' lang")
    assert learn_languages(texts, samples=8).languages == ["en"]


@pytest.mark.parametrize("languages", [2, 4, 5, 12])
def test_codewords_differ(languages):
    codes = codewords(languages)
    assert len({tuple(c) for c in codes}) == languages


def test_surrogates(spark):
    # Invented people, numbers and accounts.
    texts = ["Anna Schmidt wrote from a.b@mail.example.com; card 4111 1111 1111 1111.", "Card 4111111111111111, A.B@mail.example.com, Иван Петров", "nothing here", None, ""]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_replaced string")
    replaced, count = replace_private_data(docs, "one")
    out = {r.doc_id: (r.text, r[count]) for r in replaced.collect()}
    assert [out[i] for i in (2, 3, 4)] == [("nothing here", 0), (None, 0), ("", 0)]
    assert out[0][1] == out[1][1] == 3
    card, address = r"\d{4} \d{4} \d{4} \d{4}", r"\S+@\S+\.example\.org"
    assert re.search(card, out[0][0])[0].replace(" ", "") == re.search(r"\d{16}", out[1][0])[0] != "4111111111111111"
    assert re.search(address, out[0][0])[0].rstrip(";") == re.search(address, out[1][0])[0].rstrip(",")
    assert re.search(r"[А-Я][а-я]+ [А-Я][а-я]+ов$", out[1][0]) and "Schmidt" not in out[0][0]


def test_phone_numbers_of_many_countries(spark):
    # Invented numbers.
    numbers = ["+1 (743) 555-3824", "06 12 34 56 78", "06.12.34.56.78", "+33 6 12 34 56 78", "+33 (0)6 12 34 56 78", "612 34 56 78", "+34 612 34 56 78", "91 123 45 67"]
    numbers += ["+45 12 34 56 78", "0171/1234567", "030 / 12 34 56", "555-0123"]
    plain = ["on 31/12/2024", "in 2023/2024", "from 2024-12-31 on", "10 20 30 40", "3.1415926"]
    docs = spark.createDataFrame(list(enumerate([f"Call {n}, please" for n in numbers] + plain)), "doc_id long, text string")
    replaced, count = replace_private_data(docs, "one")
    out = [(r.text, r[count]) for r in replaced.orderBy("doc_id").collect()]
    for number, (text, found) in zip(numbers, out):
        shape = lambda t: re.sub("[0-9]", "0", t)
        assert found == 1 and number not in text and shape(text) == shape(f"Call {number}, please")
    assert out[len(numbers) :] == [(text, 0) for text in plain]


def test_surnames_alone_follow_their_person(spark):
    # Invented people.
    texts = ["Anna Schmidt met Peter Brown. Schmidt's brown dog bit Ms Schmidt, Mr. Brown and Schmidtke. Brown is a colour. anna.schmidt@mail.example.com", "Schmidt is unknown here."]
    replaced, _ = replace_private_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "one")
    first, second = (r.text for r in replaced.orderBy("doc_id").collect())
    anna, peter = re.match(r"\w+ (\w+) met \w+ (\w+)\.", first).groups()
    assert "Schmidt" != anna != peter != "Brown" and second == texts[1]
    assert first.rpartition(" ")[0].endswith(f" {anna}'s brown dog bit Ms {anna}, Mr. {peter} and Schmidtke. Brown is a colour.")


def test_people_after_a_title(spark):
    # Made-up people, none of whom has a listed given name.
    texts = ["Ms Brown met Prof. Dr. O'Neill. Brown's dog barked at Dr. Xenia Quill and at Quill.", "Mr Brown bag", "The doctor saw brown bread. Dr. said so.", "Mr Schmidt is Peter Schmidt."]
    replaced, count = replace_private_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "one")
    got = {r.doc_id: r for r in replaced.collect()}
    m = re.fullmatch(r"Ms (\w+) met Prof\. Dr\. (\w+)\. (\w+)'s dog barked at Dr\. (\w+) (\w+) and at (\w+)\.", got[0].text)
    assert m and m[1] == m[3] and m[5] == m[6] and len({m[1], m[2], m[5]}) == 3
    assert not re.search("Brown|Neill|Xenia|Quill", got[0].text) and got[0][count] == 3
    assert got[1].text == f"Mr {m[1]} bag" and got[2].text == texts[2]
    m = re.fullmatch(r"Mr (\w+) is (\w+) (\w+)\.", got[3].text)
    assert m and m[1] == m[3] != "Schmidt"


def test_people_in_several_languages(spark):
    # Invented people, and words that only look like names.
    texts = ["Olivia Brown and Alejandro Ruiz met Wolfgang Maier.", "Дарья Орлова", "Paris Match, Mark my words, Olivia said"]
    replaced, count = replace_private_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "one")
    out = [(r.text, r[count]) for r in replaced.orderBy("doc_id").collect()]
    assert [n for _, n in out] == [3, 1, 0] and out[2][0] == texts[2]
    assert not any(name in out[0][0] for name in ("Brown", "Ruiz", "Maier")) and "Орлова" not in out[1][0]
    assert re.fullmatch(r"\w+ \w+ and \w+ \w+ met \w+ \w+\.", out[0][0])


def test_surrogates_stay_distinct_in_a_crowded_range(spark):
    entities = spark.range(1000).selectExpr("'ssn' kind", "lpad(cast(id as string), 3, '0') core")
    found = assign_surrogates(entities.where("core < '040'"), "k").collect()
    assert len({r.surrogate for r in found}) == 40 and not {r.surrogate for r in found} & {r.core for r in found}


def test_mix_meets_targets(spark):
    rng = random.Random(2)
    docs = [(i, rng.choice(["a", "b", "c", None]), "w " * rng.randrange(50)) for i in range(400)] + [(400, "d", None), (401, "e", "one two"), (401, "e", "one two"), (None, "e", "x")]
    table = spark.createDataFrame(docs, "doc_id long, source string, text string")
    found = mix_sources(table).collect()
    assert len(found) == len(docs) and all(0 <= r.taken <= 2 * r.size for r in found)
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, mix_sources(table).collect()), key=str)
    sources = {(r.source_size, r.target) for r in found}
    assert sum(target for _, target in sources) == pytest.approx(1.5 * sum(size for size, _ in sources))
    for size, target in sources:
        own = sum(r.taken for r in found if (r.source_size, r.target) == (size, target))
        assert abs(own - target) <= 1.5 and target <= 2 * size


def shared_out(sizes, weights, total, most):
    """Targets by weight; whoever would get over ``most`` times its size gets that, and the rest is shared again."""
    targets, left = {}, dict(sizes)
    while left:
        level = (total - sum(targets.values())) / sum(weights[s] for s in left)
        full = [s for s in left if level * weights[s] >= most * sizes[s]]
        targets |= {s: most * sizes[s] for s in full} if full else {s: level * weights[s] for s in left}
        left = {s: n for s, n in left.items() if s not in targets}
    return targets


@pytest.mark.parametrize("sizes", [[40, 300, 90, 500, 7, 60], [100, 100, 100, 100, 100, 100], [1, 900, 1, 1, 1, 900]])
def test_targets_follow_the_weights(spark, sizes):
    names = ["B", "a", "b", "é", "\U0001f600", None]
    docs = [(10 * i + k, name, "w " * (size // 10 + (k < size % 10))) for i, (name, size) in enumerate(zip(names, sizes)) for k in range(10)]
    found = mix_sources(spark.createDataFrame(docs, "doc_id long, source string, text string"), (3, 1, 2), 1.5, 2.0).collect()
    expected = shared_out(dict(zip(names, sizes)), dict(zip(names, [3, 1, 2] * 2)), 1.5 * sum(sizes), 2)
    assert {names[r.doc_id // 10]: pytest.approx(r.target) for r in found} == expected


def test_mix_keeps_documents_without_an_id(spark):
    docs = [(i if i % 3 else None, "ab"[i % 2], f"text{i} " * (1 + i % 7)) for i in range(300)]
    table = spark.createDataFrame(docs, "doc_id long, source string, text string")
    found = mixed_documents(table, weights=(1, 1), share=0.5).collect()
    words = sum(len(text.split()) for _, _, text in docs)
    assert sum(r.taken for r in found) == pytest.approx(0.5 * words, abs=2)
    assert 20 < sum(r.doc_id is None for r in found) < 80


def test_near_duplicates_send_no_growing_table_to_every_task(spark):
    docs = spark.createDataFrame([(i, f"one of {i // 2} texts") for i in range(20)], "doc_id long, text string")
    for found in (near_duplicate_groups(docs, 4, 80), drop_near_duplicates(docs, 4, 80)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicates_move_only_texts_that_may_match(spark, monkeypatch):
    compared = []
    whole = near_duplicates._linked

    def counted(pairs, texts, *rest):
        compared.append(texts.count())
        return whole(pairs, texts, *rest)

    monkeypatch.setattr(near_duplicates, "_linked", counted)
    own = [" ".join(f"{word}{i}" for i in range(20)) for word in "abcdefgh"]
    found = near_duplicate_groups(documents(spark, rows([*own, own[0] + " end"])), 4, 80).collect()
    assert sum(r.kept for r in found) == len(own)
    assert set(compared) == {2}
