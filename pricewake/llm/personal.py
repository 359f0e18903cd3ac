"""Find personal data by form, and by contexts that the found data teach.

Emails, IP addresses, card numbers and phone numbers have forms of their own.
They, and keys of at least 16 hexadecimal digits, are seeds. A lexical pattern
is a name and the sign that ties it to a value, as in ``password=`` or
``"phone":``, or the one or two words next to a value on either side, as in
``passport number _``. Patterns and the values they introduce form a graph. A
pattern is as good as the share of its values that are held to be personal, a
value as good as the patterns that introduce it; these scores are worked out in
turn over the whole corpus. Values of patterns that end above ``least_score`` and
that have ``least_seeds`` seeds are then found as well: whatever their form after
a name and a sign, and with a digit among them next to words.

Words stand next to everything, so a second pass over the texts counts the
ordinary words in the place of the value. These are never personal; a pattern
that has too many of them to reach ``least_score`` leaves the graph at once.

Spans count code points, the end exclusive. Defined cases: a null or empty text
has no spans; equal rows get equal spans; an empty table gives an empty result.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewake.functions.shipping import ship_by_value
from pricewake.llm.tables import beside, broadcast_within, columns_of, text_key, written

KINDS = ("email", "ip", "card", "phone")
LEARNED = "secret"
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
VALUE = re.compile(r"""[=:] ?["']?([^\s"',;<>]{6,})""")
NAME = re.compile(r"""([A-Za-z_][A-Za-z0-9_.-]*)["']?\s?$""")
LONGEST_NAME = 40
NUMBERED = re.compile(r"(?<!\S)[^\s\d]*+\d\S*+")
NOT_A_WORD = re.compile(r"[\d@]")
WORDS_WITHIN = 80
LEAST_LENGTH = 6
LEAST_SCORE, LEAST_SEEDS = 0.6, 3
KEY = re.compile(r"(?=[0-9]*[a-f])(?=[a-f]*[0-9])[0-9a-f]{16,}")
SPAN = "struct<start:int,end:int,kind:string>"
CUE = "struct<pattern:string,value:bigint,seed:boolean,start:int,end:int>"


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Each @ with the longest name before it that no earlier email took, and a domain."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
            end = found.end()
        at = text.find("@", max(at + 1, end))


def luhn(digits: str) -> bool:
    twice = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(twice)) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans of the four kinds, by start and then by kind."""
    found = [(a, b, "email") for a, b in emails(text)]
    if DIGIT.search(text):
        for m in IP.finditer(text):
            if all(len(p) <= 3 and int(p) <= 255 for p in (q.lstrip("0") or "0" for q in m[0].split("."))):
                found.append((*m.span(), "ip"))
        for m in CARD.finditer(text):
            if len(m[0]) >= 14:
                digits = m[0].replace(" ", "").replace("-", "")
                if 14 <= len(digits) <= 19 and luhn(digits):
                    found.append((*m.span(), "card"))
        for m in PHONE.finditer(text):
            if 10 <= sum(map(str.isdigit, m[0])) <= 15:
                found.append((*m.span(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def cues(text: str, spans: list[tuple[int, int, str]]) -> list[tuple[str, int, bool, int, int]]:
    """Values that a pattern introduces: pattern, hash of the value, whether it is a seed, start, end."""
    found = []
    for m in VALUE.finditer(text):
        name = NAME.search(text[max(0, m.start() - LONGEST_NAME):m.start()])
        if name:
            start, end = m.span(1)
            seed = bool(KEY.fullmatch(m[1])) or any(a < end and start < b for a, b, _ in spans)
            found.append((name[1].lower() + text[m.start()], value_hash(m[1]), seed, start, end))
    return found + word_cues(text, spans, found)


def value_hash(value: str) -> int:
    return xxhash.xxh3_64_intdigest(value.encode("utf-8", "surrogatepass")) - 2**63


def word_patterns(left2: str, left: str, right: str, right2: str) -> list[str]:
    """Patterns of the words around a value, whose place is the underscore."""
    is_word = lambda w: w[:1].isalpha() and w[-1] not in ":="
    found = []
    if is_word(left):
        found += [f"{left} _", f"{left2} {left} _"] if is_word(left2) else [f"{left} _"]
    if is_word(right):
        found += [f"_ {right}", f"_ {right} {right2}"] if is_word(right2) else [f"_ {right}"]
    return found


def words_around(text: str, start: int, end: int) -> tuple[str, str, str, str]:
    """Two lower-case words before and two after a span; empty where none is set off by a blank."""
    left = text[max(0, start - WORDS_WITHIN):start].rstrip(string.punctuation)
    right = text[end:end + WORDS_WITHIN].lstrip(string.punctuation)
    before = left.lower().split() if left[-1:].isspace() else []
    after = right.lower().split() if right[:1].isspace() else []
    # The outermost word may be cut.
    before = before[1:] if start > WORDS_WITHIN else before
    after = after[:-1] if end + WORDS_WITHIN < len(text) else after
    return *["", "", *before][-2:], *[*after, "", ""][:2]


def word_cues(text: str, spans: list[tuple[int, int, str]],
              named: list[tuple[str, int, bool, int, int]]) -> list[tuple[str, int, bool, int, int]]:
    """The same for patterns of words; values are the spans, and other values with a digit."""
    if not spans and not DIGIT.search(text):
        return []
    values = {(a, b): True for a, b, _ in spans}
    for _, _, seed, a, b in named:
        if DIGIT.search(text, a, b):
            values.setdefault((a, b), seed)
    taken, at = sorted(values), 0
    reach = 0  # the furthest end of the values that start before a token's end
    for m in NUMBERED.finditer(text):
        while at < len(taken) and taken[at][0] < m.end():
            reach, at = max(reach, taken[at][1]), at + 1
        if reach <= m.start():
            value = m[0].strip(string.punctuation)
            start = m.start() + m[0].index(value)
            values[start, start + len(value)] = bool(KEY.fullmatch(value))
    return [(pattern, value_hash(text[a:b]), seed, a, b) for (a, b), seed in values.items()
            for pattern in word_patterns(*words_around(text, a, b))]


def ordinary_words(most: dict[str, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (pattern, word) of distinct ordinary words in the value's place, up to one more than ``most``."""
    def next_to(pattern: str) -> str:
        words = pattern.split(" ")
        return f"_ {words[1]}" if words[0] == "_" else words[-2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_, near, seen = dict(most), Counter(map(next_to, most)), {}
        lefts, rights = ({w for w in near if w[:2] != "_ "}, {w[2:] for w in near if w[:2] == "_ "})
        for batch in batches:
            for text in batch.column(0) if open_ else ():
                words = (text.as_py() or "").lower().split()
                for at, (left, word, right) in enumerate(zip(["", *words], words, [*words[1:], ""])):
                    if (left in lefts or right in rights) and not NOT_A_WORD.search(word):
                        left2, right2 = words[at - 2] if at > 1 else "", words[at + 2] if at + 2 < len(words) else ""
                        for pattern in word_patterns(left2, left, right, right2):
                            if pattern in open_:
                                found = seen.setdefault(pattern, set())
                                found.add(word)
                                if len(found) > open_[pattern]:
                                    del open_[pattern]
                                    beside = next_to(pattern)
                                    near[beside] -= 1
                                    if not near[beside]:
                                        lefts.discard(beside)
                                        rights.discard(beside[2:] if beside[:2] == "_ " else None)
        rows = [(p, w) for p, found in seen.items() for w in found]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in (0, 1)], ["pattern", "word"])

    return run


def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])
    cue = pa.struct([("pattern", pa.string()), ("value", pa.int64()), ("seed", pa.bool_()), ("start", pa.int32()),
                     ("end", pa.int32())])
    for batch in batches:
        spans, found = [], []
        for text in batch.column(2):
            text = text.as_py() or ""
            own = base_spans(text)
            spans.append([dict(zip(("start", "end", "kind"), s)) for s in own])
            found.append([dict(zip(("pattern", "value", "seed", "start", "end"), c)) for c in cues(text, own)])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(spans, pa.list_(span)), pa.array(found, pa.list_(cue))],
            ["doc_id", "key", "spans", "cues"])


def of_words(pattern: str = "pattern") -> Column:
    return F.col(pattern).startswith("_ ") | F.col(pattern).endswith(" _")


def telling_patterns(found: DataFrame, docs: DataFrame, least_score: float, least_seeds: int) -> DataFrame:
    """(pattern, ordinary): patterns of words that can reach ``least_score``, and how many ordinary words they have."""
    value = F.col("value")
    taught = (found.filter(of_words()).groupBy("pattern")
              .agg(F.count_distinct(F.when(F.col("seed"), value)).alias("seeds"), F.count_distinct(value).alias("n"))
              .filter(F.col("seeds") >= least_seeds)
              .select("pattern", F.greatest(F.lit(0), F.floor(F.col("n") / least_score - F.col("n") - 1)).cast("int").alias("most")))
    taught = written(taught, "taught")
    most = {r["pattern"]: r["most"] for r in taught.toLocalIterator()}
    if not most:
        return taught.select("pattern", F.lit(0).cast("long").alias("ordinary"))
    words = docs.select("text").mapInArrow(ordinary_words(most), "pattern string, word string").distinct()
    counts = words.groupBy("pattern").agg(F.count("*").alias("ordinary"))
    return written(taught.join(counts, "pattern", "left").select("pattern", "most", F.coalesce("ordinary", F.lit(0)).alias("ordinary"))
                   .filter("ordinary <= most").select("pattern", F.col("ordinary").cast("long")), "telling")


def learned_patterns(found: DataFrame, docs: DataFrame, rounds: int = 3, least_score: float = LEAST_SCORE,
                     least_seeds: int = LEAST_SEEDS) -> DataFrame:
    """Patterns whose values are held to be personal, from rows (pattern, value, seed) found in ``docs``."""
    telling = telling_patterns(found, docs, least_score, least_seeds)
    found = found.filter(~of_words()).withColumn("ordinary", F.lit(0).cast("long")).select("pattern", "value", "seed", "ordinary").union(
        found.join(telling, "pattern").select("pattern", "value", "seed", "ordinary"))
    edges = written(found.groupBy("pattern", "value").agg(F.max("seed").cast("double").alias("seed"), F.max("ordinary").alias("ordinary")),
                    "edges")
    values = edges.withColumn("held", F.col("seed"))
    for _ in range(rounds):
        # One more value that is not personal keeps rare patterns low.
        patterns = written(values.groupBy("pattern").agg(
            (F.sum("held") / (F.count("*") + F.max("ordinary") + 1)).alias("score"), F.sum("seed").alias("seeds")), "patterns")
        by_value = (edges.join(patterns, "pattern").groupBy("value").agg(F.max("seed").alias("is_seed"), F.avg("score").alias("mean")))
        values = edges.join(by_value.select("value", F.greatest("is_seed", "mean").alias("held")), "value")
    return patterns.filter((F.col("score") >= least_score) & (F.col("seeds") >= least_seeds)).select("pattern")


def row_key() -> Column:
    return F.xxhash64("doc_id", text_key())


def all_spans(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The scanned rows (doc_id, key, spans), and (key, learned) for rows with learned spans."""
    scanned = docs.select("doc_id", row_key().alias("key"), "text")
    scanned = written(scanned.mapInArrow(scan, f"{columns_of(scanned.select('doc_id', 'key'))}, spans array<{SPAN}>, cues array<{CUE}>"),
                      "scanned")
    found = scanned.select("key", F.explode("cues").alias("cue")).select("key", "cue.*")
    span = F.struct("start", "end", F.lit(LEARNED).alias("kind"))
    long_enough = ~of_words() | (F.col("end") - F.col("start") >= LEAST_LENGTH)
    learned = found.filter(long_enough).join(learned_patterns(found, docs), "pattern").groupBy("key").agg(F.collect_set(span).alias("learned"))
    return scanned, written(learned, "learned")


def apart(learned: Column, spans: Column) -> Column:
    """Learned spans that no base span overlaps."""
    return F.filter(F.coalesce(learned, F.array()), lambda a: ~F.exists(
        spans, lambda b: (a["start"] < b["end"]) & (b["start"] < a["end"])))


def find_spans(docs: DataFrame) -> DataFrame:
    """doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans, n_secret."""
    scanned, learned = all_spans(docs)
    order = F.array(*[F.lit(k) for k in (*KINDS, LEARNED)])
    count = lambda kind: F.size(F.filter("own", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        placed = F.array_sort(F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.array_position(order, s["kind"]).alias("place"), s["end"].alias("end"), s["kind"].alias("kind"))))
        return F.array_join(F.transform(placed, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    more = apart(F.col("learned"), F.col("own"))
    return scanned.withColumnRenamed("spans", "own").join(learned, "key", "left").select(
        "doc_id", *[count(k) for k in KINDS], F.sha2(listed(F.col("own")), 256).alias("base_sha256"),
        listed(F.concat("own", more)).alias("spans"), F.size(more).cast("long").alias("n_secret"))


@beside("doc_id", "text")
def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each span replaced by its kind in angle brackets, as in <EMAIL>."""
    learned = all_spans(docs)[1].withColumnRenamed("key", "_key")
    small = broadcast_within(learned, F.size("learned") * 32 + 32)
    rest = [c for c in docs.columns if c != "text"]
    rows = docs.join(small, row_key() == F.col("_key"), "left").select(*rest, "learned", "text")
    at = len(rest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, more in zip(batch.column(at + 1), batch.column(at)):
                text = text.as_py()
                spans = base_spans(text or "") + [(s["start"], s["end"], s["kind"]) for s in more.as_py() or ()]
                parts, end = [], 0
                for start, stop, kind in sorted(spans):
                    if start >= end:
                        parts += text[end:start], f"<{kind.upper()}>"
                    end = max(end, stop)
                texts.append("".join([*parts, text[end:]]) if spans else text)
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], pa.array(texts, pa.string())], [*rest, "text"])

    return rows.mapInArrow(run, columns_of(docs.select(*rest), "text string")).select(*docs.columns)


ship_by_value(__name__)
