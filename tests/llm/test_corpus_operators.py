"""The corpus operators against brute-force versions, on small made-up rows with odd ones."""

import bisect
import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tabflow.llm import chat, exact_dedup, hosts, mixing, packing, pii, pseudo_likelihood, quality_model, quality_rules, simhash
from tabflow.llm.components import connected_components
from tabflow.llm.storage import stored

SCHEMA = "doc_id long, text string, lang string, source string, size string, hash int, part int"
WORDS = "the of and in to river stone water light grey house walk seen from over under night day with some".split()


def sentence(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randint(0, 30)) for _ in range(n))


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: plain ones, copies, near copies, empty, null, one word, very long."""
    plain = [sentence(i, 80 + i) for i in range(40)]
    near = [plain[0] + " extra", plain[0] + " extra more", plain[1].replace("the", "a", 1)]
    copies = [plain[2], plain[2].replace(" ", "\n"), " " + plain[2] + "  ", plain[2]]
    return [*plain, *near, *copies, "", None, " \t", "word", "word", "É\U0001f600 x", sentence(99, 30_000), "same " * 5000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    sources = ["a", "b", None, "c", "a"]
    rows = [(i, t, "en" if i % 3 else None, sources[i % 5], "clash", 1, 2) for i, t in enumerate(texts)]
    return stored(spark.createDataFrame(rows, SCHEMA).repartition(3), "test-docs")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_personal_data_matches_plain_patterns(spark):
    def digits(m):
        return re.sub("[^0-9]", "", m)

    def luhn(d):
        return sum(sum(divmod(int(c) * 2, 10)) if i % 2 else int(c) for i, c in enumerate(reversed(d))) % 10 == 0

    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    rng = random.Random(5)
    # Made up: no address, card or number here belongs to anyone.
    rows = ["a@b.c_d@e.f.g x@y..z", "1.2.3.4.5.6.7.8 999.1.1.1", "4111 1111 1111 1111 5", "É\U0001f600 +1 (017) 555-7713.", None, ""]
    rows += ["".join(rng.choice("0123456789 -.+(@a,é") for _ in range(rng.randint(1, 60))) for _ in range(1500)]
    rows += ["x" * 50_000 + "@", "1" * 3000 + ".1.1.1", "a.b" * 5000 + "@c.d" + ".e" * 5000]
    table = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    for got in pii.personal_data_report(table).collect():
        text = rows[got.doc_id] or ""
        want = sorted((m.start(), i, m.end()) for i, (_, p, ok) in enumerate(kinds) for m in re.finditer(p, text) if ok(m[0]))
        joined = ",".join(f"{kinds[i][0]}:{a}:{b}" for a, i, b in want)
        assert got.base_sha256 == sha(joined), text[:100]
        assert set(filter(None, joined.split(","))) <= set(got.spans.split(","))


def test_added_kinds_need_their_check_or_context(spark):
    # Made up: an example account number, a random token and a number of a reserved range.
    rows = ["iban GB82 WEST 1234 5698 7654 32", "iban GB83 WEST 1234 5698 7654 32", "token = 04dbebab91ab85687d33eeaaf9ac699e1188f962",
            "build 04dbebab91ab85687d33eeaaf9ac699e1188f962", "call 212 555 1234", "part 212 555 1234"]
    table = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: r.spans.split(":")[0] for r in pii.personal_data_report(table).collect()}
    assert got == {0: "iban", 1: "", 2: "secret", 3: "", 4: "local_phone", 5: ""}


def test_account_codes_end_where_their_country_says(spark):
    # Made up: example account numbers, followed by other upper-case words.
    rows = ["AT61 1904 3002 3457 3201 EUR", "AT611904300234573201 EUR", "NO93 8601 1117 947 ABC", "AT61 1904 3002 3457 3202 EUR", "XX61 1904 3002 3457 3201"]
    table = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in pii.personal_data_report(table).collect()}
    assert got == {0: "iban:0:24", 1: "iban:0:20", 2: "iban:0:18", 3: "", 4: ""}


def test_very_many_matches_in_one_text(spark):
    # Made up: numbered addresses and numbers of a reserved range, more than are gathered at a time.
    text = " ".join(f"é user{i}@mail.org tel 212 555 {1000 + i}, visa 4111 1111 1111 1111;" for i in range(3000))
    found = pii.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    for kind, pattern in [("email", r"user[0-9]+@mail\.org"), ("local_phone", r"212 555 [0-9]{4}"), ("card", r"4111 1111 1111 1111")]:
        assert [(s.start, s.end) for s in found.spans if s.kind == kind] == [m.span() for m in re.finditer(pattern, text)]


def test_added_spans_stay_apart_from_base_spans(spark):
    # Made up: random characters around tokens and numbers of a reserved range.
    rng = random.Random(3)
    parts = ["212 555 1234", "a1b2c3d4e5f6a7b8c9d0e1f2a3b4", "@x.org", "4111 1111 1111 1111", "1.2.3.4", " tel ", " token ", " ", "+1 ", "-", "."]
    rows = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 40))) for _ in range(300)]
    seen = 0
    for r in pii.find_personal_data(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect():
        base = {(s.start, s.end) for s in r.base}
        added = [(s.start, s.end) for s in r.spans if s.kind in {kind.name for kind in pii.ADDED}]
        assert not any(a < d and c < b for a, b in added for c, d in base)
        assert len(r.spans) == len(added) + len(r.base)
        seen += len(added)
    assert seen > 50


def test_context_reaches_past_other_matches(spark):
    # Made up: numbers of a reserved range.
    rows = ["phone 212 555 1234 or 212 555 1235", "212 555 1234, 212 555 1235 (phone)", "phone 212 555 1234" + " " * 40 + "212 555 1235"]
    table = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in pii.personal_data_report(table).collect()}
    assert got == {0: "local_phone:6:18,local_phone:22:34", 1: "local_phone:0:12,local_phone:14:26", 2: "local_phone:6:18"}


def test_long_secrets(spark):
    # Made up: repeated characters in place of real tokens.
    rows = ["token " + "ab12" * 40, "token " + "Zx_9" * 500, "token " + "ab12" * 40 + "Z"]
    table = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in pii.personal_data_report(table).collect()}
    assert got == {0: "secret:6:166", 1: "secret:6:2006", 2: "secret:6:167"}


def brute_components(prints, max_bits):
    names = {}
    for start in prints:
        if start in names:
            continue
        group, todo = {start}, [start]
        while todo:
            x = todo.pop()
            new = {y for y in prints if y not in group and ((x ^ y) & (2**64 - 1)).bit_count() <= max_bits}
            group |= new
            todo += new
        names |= dict.fromkeys(group, min(i for f in group for i in prints[f]))
    return names


def test_near_duplicate_groups_match_brute_force(docs, texts):
    rows = simhash.near_duplicate_groups(docs).collect()
    assert len(rows) == len(texts)
    prints = collections.defaultdict(list)
    for r in rows:
        assert r.fingerprint == simhash.fingerprint(texts[r.doc_id])
        prints[r.fingerprint].append(r.doc_id)
    names = brute_components(prints, 4)
    assert all(r.component_id == names[r.fingerprint] for r in rows)
    kept = [r.doc_id for r in simhash.drop_near_duplicates(docs.union(docs.where("doc_id = 7"))).collect()]
    assert sorted(kept) == sorted(set(names.values()))


@pytest.mark.parametrize("n", [1000, 10**6, 10**10])
@pytest.mark.parametrize("max_bits", [0, 1, 4])
def test_partitions_find_every_close_pair(n, max_bits):
    rng = np.random.default_rng(n % 97 + max_bits)
    parts = simhash.plan_partitions(n, np.full((64, 64), 0.25) + np.eye(64) * 0.25, max_bits)
    for _ in range(300):
        changed = rng.choice(64, max_bits, replace=False)
        assert any(sum(int(b) in p.bits for b in changed) <= p.threshold for p in parts)


def test_connected_components(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(60)] + [(rng.randint(100, 300), rng.randint(100, 300)) for _ in range(120)] + [(500, 500), (None, 1)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    near = collections.defaultdict(set)
    for a, b in edges:
        if a is not None and a != b:
            near[a].add(b)
            near[b].add(a)
    assert got.keys() == near.keys()
    for start in near:
        group, todo = {start}, [start]
        while todo:
            todo += (new := near[todo.pop()] - group)
            group |= new
        assert got[start] == min(group)


@pytest.mark.parametrize("weak", [False, True])
def test_exact_duplicates(docs, texts, weak):
    from pyspark.sql import functions as F

    hashed = (lambda t: F.unhex(F.md5(F.substring(t, 1, 1)))) if weak else exact_dedup.content_hash
    groups = collections.defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub(r"[ \t-\r]", "", t or "")].append((-len(t or ""), i))
    want = {(i, min(g)[1], len(g), i == min(g)[1], sha(t)) for t, g in groups.items() for _, i in g}
    assert {tuple(r) for r in exact_dedup.duplicate_groups(docs, hashed).collect()} == want
    if not weak:
        kept = exact_dedup.drop_exact_duplicates(docs.union(docs.where("doc_id = 7")))
        assert kept.columns == docs.columns
        assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, keep, *_ in want if i == keep)


def test_source_mix(docs, texts):
    rows = mixing.mix_sources(docs).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix_sources(docs.repartition(5)).collect()))
    source = {r.doc_id: r.source for r in docs.collect()}
    sizes, taken, target = collections.Counter(), collections.Counter(), {}
    for r in rows:
        assert r.size == len(re.findall(r"[^ \t-\r]+", texts[r.doc_id] or "")) and r.taken <= 3 * r.size
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights, fixed = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, {}
    while True:
        unit = (sum(sizes.values()) - sum(fixed.values())) / (sum(w for s, w in weights.items() if s not in fixed) or 1)
        above = [s for s in order if s not in fixed and unit * weights[s] > 3 * sizes[s]]
        if not above:
            break
        fixed |= {s: 3 * sizes[s] for s in above}
    for s in order:
        assert target[s] == pytest.approx(fixed.get(s, unit * weights[s]))
        largest = max(r.size for r in rows if source[r.doc_id] == s)
        assert abs(taken[s] - target[s]) <= largest / 2 + 1
    mixed = collections.Counter(r.doc_id for r in mixing.apply_mix(docs).collect())
    assert mixed == {r.doc_id: r.taken // r.size for r in rows if r.taken}


def test_source_mix_fills_up_around_long_documents(spark):
    # Each source has a few long documents, larger than what its target leaves at times.
    rows = [(s * 1000 + i, f"s{s:02}", 3000 if i < 3 else 20 + i % 30) for s in range(12) for i in range(200)]
    sizes = stored(spark.createDataFrame(rows, "doc_id long, source string, size long"), "test-sizes")
    taken, target = collections.Counter(), {}
    for r in mixing.take(sizes, mixing.mix_plan(sizes)).collect():
        taken[r.source] += r.n_copies * r.size
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 25 for s in target), [taken[s] - target[s] for s in target]


def naive_best_fit(lengths, capacity):
    rooms, used = [], 0
    for length in sorted(lengths, reverse=True):
        at = bisect.bisect_left(rooms, length)
        room = rooms.pop(at) if at < len(rooms) else capacity
        used += room == capacity
        if room > length:
            bisect.insort(rooms, room - length)
    return used


@pytest.mark.parametrize("capacity", [1, 7, 100, 4096])
def test_best_fit_uses_as_many_sequences_as_one_by_one(capacity):
    rng = random.Random(capacity)
    for _ in range(30):
        lengths = [max(1, int(capacity * rng.random() ** 2)) for _ in range(rng.randint(1, 400))]
        runs = packing.best_fit(collections.Counter(lengths), capacity)
        last = {}
        for (length, rank, first, each, _), after in zip(runs, [*runs[1:], None]):
            n = (after[1] if after is not None and after[0] == length else lengths.count(length)) - rank
            last |= dict.fromkeys(range(first, first + -(-n // each)))
        assert len(last) == naive_best_fit(lengths, capacity)


def test_packing_round_trip(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    want = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    packed = stored(packing.pack(stored(packing.tokenized_pieces(docs, path, 512), "test-pieces"), 512), "test-packed")
    rows = packed.collect()
    whole = {r.sequence_id: np.frombuffer(r.tokens, "<u4") for r in packing.sequences(packed).collect()}
    back = collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(back[r.doc_id])
        back[r.doc_id] += whole[r.sequence_id][r.offset : r.offset + r.length].tolist()
    assert back == want
    assert sum(map(len, whole.values())) == sum(map(len, want.values())) and max(map(len, whole.values())) <= 512
    assert len(whole) == naive_best_fit([r.length for r in rows], 512)


def test_word_tokenizer_equals_whole_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, words = Tokenizer.from_file(path), packing.WordTokenizer(path)
    rng = random.Random(1)
    alphabet = "abcDEé'ß ÀŉİſǺ  \x1c\t\n,.!<|>0²½µ中\U0001f600"
    samples = ["".join(rng.choice(alphabet) for _ in range(40)) for _ in range(2000)] + ["<|endoftext|> DON'T it'S", "é É"]
    for text in samples:
        assert np.frombuffer(words.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_text_counts(texts):
    rng = random.Random(4)
    for text in [*texts[:-2], "a b a b a b", "x\nx\n \n \nx #|", *["".join(rng.choice("ab \n#") for _ in range(60)) for _ in range(300)]]:
        text = text or ""
        words = re.findall(r"[^ \t-\r]+", text)
        lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\f\r")]
        windows = collections.Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        assert quality_rules.text_counts(text) == (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered))


def test_cutoffs_bound_false_rejections():
    assert quality_rules.chance_of_so_few(0, 100, 0.05) == pytest.approx(0.95**100)
    assert quality_rules.chance_of_so_few(5, 100, 0.05) == pytest.approx(0.6160, abs=1e-4)
    rng, wrong = np.random.default_rng(3), 0
    cutoffs = np.linspace(0.99, 0.5, 50)
    for _ in range(400):
        values = rng.random(600)
        cut = quality_rules.strictest_safe(cutoffs, [(values > c).sum() for c in cutoffs], 600, 0.05, 0.1)
        wrong += cut is not None and 1 - cut > 0.05 + 1e-9
    assert wrong / 400 <= 0.13


def test_quality_rules_keep_good_documents(spark, docs, texts):
    labels = spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in quality_rules.apply_quality_rules(docs, labels).collect()}
    assert len(rows) == len(texts) and all(rows[i].kept for i in range(40))
    assert rows[texts.index("word")].base_failed and rows[len(texts) - 1].base_failed and not rows[len(texts) - 1].kept


def test_factorisation_machine_pairs():
    rng = np.random.default_rng(1)
    model = quality_model.FactorisationMachine(0.3, rng.normal(size=6), rng.normal(size=(6, 3)))
    x = rng.normal(size=(4, 6))
    for row, got in zip(x, model.logits(x)):
        pairs = sum(model.factors[i] @ model.factors[j] * row[i] * row[j] for i in range(6) for j in range(i))
        assert got == pytest.approx(0.3 + row @ model.linear + pairs)
    # A pattern that only pairs can express.
    x = np.where(rng.random((2000, 6)) < 0.5, -1.0, 1.0).astype(np.float32)
    y = (x[:, 0] * x[:, 1] > 0).astype(np.float32)
    assert ((quality_model.fit(x, y).scores(x) > 0.5) == y).mean() > 0.97


def test_classifier_on_held_out_documents(spark):
    good = [(i, sentence(i, 60 + i % 90), 1) for i in range(400)]
    bad = [(1000 + i, " | ".join(sentence(i, 60 + i % 90).upper().split()), 0) for i in range(200)]
    odd = [(5000, None, None), (5001, "", None), (None, "text", None)]
    table = spark.createDataFrame(good + bad + odd, "doc_id long, text string, quality int")
    rows = quality_model.classify_quality(table, table.select("doc_id", "quality")).collect()
    assert len(rows) == 603 and all(0 <= r.score <= 1 for r in rows)
    for r in rows:
        assert r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 4 == 2)
    held = [r for r in rows if r.held_out and r.doc_id < 5000]
    assert len(held) > 100 and sum(r.predicted == (r.doc_id < 1000) for r in held) / len(held) > 0.97


def test_pseudo_likelihood(spark):
    turns = [" ".join(["red green blue yellow"] * 30)] * 60
    mixed = [" ".join(random.Random(i).choices("red green blue yellow".split(), k=120)) for i in range(60)]
    rows = list(enumerate(turns + mixed + ["", None]))
    got = {r.doc_id: r for r in pseudo_likelihood.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), rounds=3).collect()}
    assert got[120].log_likelihood == 0 and got[121].mean_log_probability is None and got[0].n_words == 120
    ordered, shuffled = (np.mean([got[i].mean_log_probability for i in span]) for span in (range(60), range(60, 120)))
    assert ordered > shuffled + 0.3


def test_network_learns_from_every_position(spark):
    # Made up: chance decides every 16th word only; all words between follow a fixed cycle.
    cycle, chance = "red green blue yellow".split(), random.Random(8)
    texts = [" ".join(cycle[i % 4] if i % 16 else chance.choice("pqrs") for i in range(124)) for _ in range(400)]
    rows = pseudo_likelihood.score_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert np.mean([r.mean_log_probability for r in rows]) > -1


def _small_vocabulary() -> pseudo_likelihood.Vocabulary:
    """Made up: 3,000 listed words and 500 rare ones, some spelled alike."""
    rare = np.bincount(np.arange(500) % 40, minlength=40)
    return pseudo_likelihood.Vocabulary.of(np.arange(3000) * 7 - 9000, 1 + 100_000 // np.arange(1, 3001), 700, rare)


def test_word_probabilities_sum_to_one_in_any_surroundings():
    known = _small_vocabulary()
    network = pseudo_likelihood.WindowNetwork(known.shares)
    rng = np.random.default_rng(1)
    for part in network.outputs:
        part[:] = rng.normal(0, 1, part.shape)
    spellings = np.flatnonzero(known.shares).astype(np.uint16)  # no word has any other
    around = np.full((len(spellings), 5), 77, np.uint16)
    around[:, 2] = spellings
    found = np.exp(network.log_probabilities(around.ravel(), np.arange(len(spellings)) * 5 + 2))
    assert found.sum() == pytest.approx(1, abs=1e-3)
    within = np.bincount(known.spellings, np.exp(known.within), len(known.shares))
    within[known.rare_from :] += np.exp(known.rare_within) * np.bincount(np.arange(500) % 40)
    assert np.allclose(within[known.shares > 0], 1, atol=1e-3)


def test_document_score_equals_plain_calculation():
    known = _small_vocabulary()
    network = pseudo_likelihood.WindowNetwork(known.shares)
    rng = np.random.default_rng(2)
    for part in [*network.outputs, *network.scales]:
        part[:] = rng.normal(0, 1, part.shape)
    text = known.spellings[rng.integers(0, 3000, 50)]
    row, at = pseudo_likelihood._joined([text.tobytes()])
    space, total = pseudo_likelihood.SPACE, 0.0
    padded = [space, space, *text.tolist(), space, space]
    for i, own in enumerate(text.tolist()):
        near = [padded[i + 2 + shift] // 32 + n * 1025 for n, shift in enumerate((-2, -1, 1, 2))]
        hidden, begun = np.tanh(sum(network.inputs[c].astype(float) for c in near)), 0
        for level, symbol in enumerate((own // 1024, own // 32 % 32, own % 32)):
            if level:
                hidden = hidden * network.scales[level - 1][begun % 32]
            alike = known.shares.reshape(32**level, 32, -1)[begun].sum(axis=1)
            weights = alike * np.exp(hidden @ network.outputs[level])
            total += np.log(weights[symbol] / weights.sum())
            begun = begun * 32 + symbol
    assert network.log_probabilities(row, at).sum() == pytest.approx(total, rel=1e-4)


def test_training_step_follows_the_slope():
    """A step moves every kind of parameter against its slope, measured by small changes."""
    known = _small_vocabulary()
    rng = np.random.default_rng(3)
    row, at = pseudo_likelihood._joined([known.spellings[rng.integers(0, 3000, 300)].tobytes()])
    network = pseudo_likelihood.WindowNetwork(known.shares)
    for part in network.outputs:
        part[:] = rng.normal(0, 0.5, part.shape)
    start, slopes = network.flat(), {}

    class Recorder(pseudo_likelihood.Trainer):
        def move(self, part, slope, rows=slice(None)):
            whole = np.zeros_like(part)
            whole[rows] = slope
            slopes[id(part)] = whole

    Recorder(network).step(row, at)
    slope = np.concatenate([slopes[id(p)].ravel() for p in network.parts()])
    way = np.sign(slope) * np.float32(1e-3)
    losses = []
    for sign in (1, -1):
        network.set_flat(start + sign * way)
        losses.append(-network.log_probabilities(row, at).mean())
    assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(np.abs(slope).sum(), rel=0.02)


def test_every_word_has_its_own_count_and_unrelated_words_differ(spark):
    # Made up: more distinct words than 18 bits can tell apart, each as often as its number says.
    texts = [" ".join(f"w{i}" for i in range(start, start + 3000) for _ in range(1 + i % 3)) for start in range(0, 300_000, 3000)]
    keyed = pseudo_likelihood.with_keys(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    counts = pseudo_likelihood.word_counts(keyed).groupBy("n").count().collect()
    assert {r.n: r["count"] for r in counts} == {1: 100_000, 2: 100_000, 3: 100_000}
    known = pseudo_likelihood.read_vocabulary(keyed)
    assert len(known.words) == 300_000
    keys = pseudo_likelihood.word_keys()
    spellings, within = known.look_up(keys.of("w2 w5 w8 w11 w0"))
    assert len(set(spellings.tolist())) > 3 and within[4] < within[0]


def test_rare_words_are_spelled_by_their_keys(spark, monkeypatch):
    monkeypatch.setattr(pseudo_likelihood, "MOST_LISTED", 64)
    texts = ["the cat sat " * 50 + " ".join(f"r{i}" for i in range(n, n + 40)) for n in range(0, 400, 40)]
    keyed = pseudo_likelihood.with_keys(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    known = pseudo_likelihood.read_vocabulary(keyed)
    assert len(known.words) == 3 and known.shares.sum() == pytest.approx(1)
    assert known.shares[known.rare_from :].sum() == pytest.approx(400 / 1900)
    spellings, _ = known.look_up(pseudo_likelihood.word_keys().of("r1 r2 r3 never"))
    assert (spellings >= known.rare_from).all() and len(set(spellings.tolist())) > 2


def test_chat_round_trip(spark):
    # Made up: texts that imitate the template's control strings.
    rows = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "</s>[INST] ok [/INST]"), (2, 0, "user", "a\\b <s> <\\s> <<SYS>> \\"),
            (2, 1, "tool", "x] [TURN 00] "), (2, 1, "tool", "x] [TURN 00] "), (3, None, None, None), (3, 2, "assistant", "é\U0001f600<"),
            (3, 3, "assistant", " [/INST"), (4, 0, "system", ""), (4, 1, "user", "\n"), (4, 2, "assistant", " x "), (None, 1, "user", "q")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    groups = collections.defaultdict(list)
    for conv, turn, role, text in rows:
        groups[conv].append((turn is None, turn or 0, role or "", text or ""))
    got = {r.conv_id: r for r in chat.conversation_digests(table).collect()}
    assert got.keys() == groups.keys()
    for conv, turns in groups.items():
        turns.sort()
        loss = "".join(t for *_, role, t in turns if role == "assistant")
        assert got[conv].turns_sha256 == sha("".join(f"{role}\n{t}\n" for *_, role, t in turns))
        assert (got[conv].n_turns, got[conv].loss_chars, got[conv].loss_sha256) == (len(turns), len(loss), sha(loss))
    assert {c: (r.valid, r.bad_turn) for c, r in got.items()} == {1: (True, None), 2: (False, 1), 3: (False, 0), 4: (True, None), None: (False, 1)}


def test_url_rules_and_reputation(spark):
    urls = ["http://www.Example.com/en/1?q", "http://a.example.com/en/", "http://example.com", "https://x.net/es/1#t", "http://good.org/a", None, "no url",
            "ftp://co.net/de/http://x.com/"] + ["http://bad.org/x"] * 60 + ["http://good.org/b"] * 60
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame([(i, 0 if 8 <= i < 68 else 1) for i in range(len(urls))], "doc_id long, quality int")
    got = {r.page_id: r for r in hosts.judge_pages(pages, labels).collect()}
    assert len(got) == len(urls)
    assert [(got[i].host, got[i].path, got[i].rule, got[i].verdict) for i in range(9)] == [
        ("www.example.com", "/en/1", "www.example.com/en/", "allow"), ("a.example.com", "/en/", "example.com/en/", "block"),
        ("example.com", "", None, "allow"), ("x.net", "/es/1", "net/es/", "block"), ("good.org", "/a", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("co.net", "/de/http://x.com/", None, "allow"), ("bad.org", "/x", None, "block")]


def test_empty_tables(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pages = spark.createDataFrame([], "page_id long, url string")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    results = [
        pii.personal_data_report(empty), simhash.near_duplicate_groups(empty), simhash.drop_near_duplicates(empty), mixing.mix_sources(empty),
        mixing.apply_mix(empty), packing.pack(stored(packing.tokenized_pieces(empty, path), "none")), exact_dedup.duplicate_groups(empty),
        exact_dedup.drop_exact_duplicates(empty), quality_rules.apply_quality_rules(empty, labels), pseudo_likelihood.score_documents(empty),
        chat.conversation_digests(turns), hosts.judge_pages(pages, labels), quality_model.classify_quality(empty, labels),
    ]
    assert [r.count() for r in results] == [0] * len(results)
