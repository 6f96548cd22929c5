"""Personal data and credentials in texts, found with Spark expressions alone.

E-mail and IP addresses, card numbers and phone numbers with a plus sign follow
fixed formats and are always reported. Credentials and phone numbers in national
notation have no one format, and digests, order numbers and serial numbers look
like them, so weak supervision decides: for each of the two kinds a format
labeler, a word-list labeler and two more for context or randomness vote on every
candidate; expectation-maximisation over the vote counts estimates how reliable
each labeler is in this corpus; and the resulting labels train a logistic
classifier on the votes and the candidate's shape. Votes and shape are eight
yes-or-no values, so the counts that leave the executors have at most 256 rows
for each kind whatever the corpus.

Texts are searched in blocks that end where no match can go on, so the time
grows with the length of a text, not with its square.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.common import documents

_LOCAL = "A-Za-z0-9._%+-"
#: In Java's syntax. The possessive forms and the starts at the edge of a run keep the time linear in the text.
PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What may be of a kind that the votes decide on: tokens of 12 or more letters and digits, with both, and
#: digits in groups, of which those with 9 to 19 digits and no plus sign are candidates.
CANDIDATES = {
    "secret": r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{12,}+",
    "local_phone": r"(?<![0-9A-Za-z])\+?+\(?+[0-9](?:[\x20()/.-]{0,2}[0-9])++",
}

#: At least 2,048 characters, up to a line feed or a letter and a space; no pattern above matches across either.
BLOCK = r"(?s).{2048}.*?(?:\n|[A-Za-z]\x20)|.+"

#: Credential formats: cloud access keys, source-hosting tokens, digests and other hexadecimal keys.
KEY_FORMATS = r"^(?:A[KS]IA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|[0-9a-fA-F]{32,64})$"
#: Words that announce a credential, and prefixes that issuers give theirs.
KEY_WORDS = r"(?i)(?:password|passwd|pwd|passphrase|token|secret|credential|bearer|api[_-]?key|access[_-]?key)[^A-Za-z0-9]{1,6}$"
KEY_PREFIXES = r"^(?:A[KS]IA|gh[pousr]_|sk-|xox[abp]-)"
ASSIGNED = r"[=:][\x20]?[\"']?$"
#: National notations: ten digits in three groups, or a leading zero before the area code.
PHONE_FORMATS = (
    r"^(?:1[\x20.-])?\(?[2-9][0-9]{2}\)?[\x20.-]{1,2}[2-9][0-9]{2}[\x20.-][0-9]{4}$"
    r"|^\(?0[1-9][0-9]{1,4}\)?[\x20/.-]{1,2}[0-9]{2,}(?:[\x20.-]?[0-9]{2,})*$"
)
#: Words that announce a phone number in English, German, French and Spanish, those of an invitation to call, and
#: those that announce another number.
PHONE_WORDS = r"(?i)(?:phone|tel|telephone|mobile|cell|call|fax|telefon|handy|anruf|téléphone|portable|teléfono|móvil)[^A-Za-z0-9]{1,6}$"
CONTACT_WORDS = r"(?i)\b(?:contact|reach|dial|office|home|support|hotline|me|us|my|our)\b"
RECORD_WORDS = r"(?i)(?:order|invoice|serial|ticket|ref|isbn|id|no|nr|number|part|batch|version|bestellung|commande|pedido)[^A-Za-z0-9]{1,6}$"
CONTEXT_CHARS = 24
LABELERS = 4
SHAPES = 4

#: All kinds of spans in the order in which they are listed.
KINDS = [*PATTERNS, *CANDIDATES]
_EMPTY = "array<struct<kind:int,start:int,end:int,signs:int>>"


def matches(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` in ``text`` as structs of ``start``, ``end`` and ``found``, in characters."""
    zipped = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,found:string>>").alias("out"))

    def step(state: Column, item: Column) -> Column:
        begin = state["at"] + F.length(item["gap"])
        end = begin + F.length(item["found"])
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(F.struct(begin.alias("start"), end.alias("end"), item["found"].alias("found")))).alias("out"))

    # the text after the last match has no match beside it
    whole = F.filter(zipped, lambda item: item["found"].isNotNull())
    return F.aggregate(whole, start, step, lambda state: state["out"])


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    n = F.length(digits)

    def add(total: Column, k: Column) -> Column:
        digit = F.substring(digits, n - k, F.lit(1)).cast("int") * F.when(k % 2 == 1, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), add) % 10 == 0


def valid(kind: str, found: Column) -> Column:
    """The further conditions on a match of ``PATTERNS[kind]``."""
    if kind == "ip":
        part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
        return found.rlike(rf"^{part}(?:\.{part}){{3}}$")
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def signs(kind: str, token: Column, before: Column) -> Column:
    """The labelers' votes in the low bits, the token's shape in the next ones."""
    if kind == "secret":
        answers = [
            token.rlike(KEY_FORMATS),
            before.rlike(KEY_WORDS) | token.rlike(KEY_PREFIXES),
            before.rlike(ASSIGNED),
            token.rlike("(?:[0-9]++[A-Za-z]++){3}"),
            token.rlike("^[0-9a-fA-F]+$"),
            token.rlike("^[0-9A-Z]+$"),
            F.length(token) >= 20,
            token.rlike("[_-]"),
        ]
    else:
        answers = [
            token.rlike(PHONE_FORMATS),
            before.rlike(PHONE_WORDS),
            ~before.rlike(RECORD_WORDS),
            before.rlike(CONTACT_WORDS),
            token.rlike("^[0-9]+$"),
            token.rlike(r"^\("),
            F.length(F.regexp_replace(token, "[^0-9]", "")) > 11,
            token.rlike("^[^0-9]?0"),
        ]
    return sum((F.when(answer, 1 << k).otherwise(0) for k, answer in enumerate(answers)), F.lit(0))


def _spans(text: Column, kind: str) -> Column:
    """Valid spans of one of the fixed formats; texts without its key character skip the search."""
    possible = text.contains({"email": "@", "ip": ".", "phone": "+"}.get(kind, ""))
    if kind != "email":
        possible &= text.rlike("[0-9]")
    kept = F.filter(matches(text, PATTERNS[kind]), lambda m: valid(kind, m["found"]))
    number = F.lit(KINDS.index(kind)).alias("kind")
    spans = F.transform(kept, lambda m: F.struct(number, m["start"].alias("start"), m["end"].alias("end"), F.lit(0).alias("signs")))
    return F.when(possible, spans).otherwise(F.array().cast(_EMPTY))


def _candidates(text: Column, lead: Column) -> Column:
    """What the votes decide on in ``text``; ``lead`` is what comes before the text."""
    def spans(kind: str) -> Column:
        def span(m: Column) -> Column:
            before = F.right(F.concat(lead, F.left(text, m["start"])), F.lit(CONTEXT_CHARS))
            number = F.lit(KINDS.index(kind)).alias("kind")
            return F.struct(number, m["start"].alias("start"), m["end"].alias("end"), signs(kind, m["found"], before).alias("signs"))

        found = matches(text, CANDIDATES[kind])
        if kind == "local_phone":
            found = F.filter(found, lambda m: ~m["found"].startswith("+") & F.length(F.regexp_replace(m["found"], "[^0-9]", "")).between(9, 19))
        return F.transform(found, span)

    return F.when(text.rlike("[0-9]"), F.concat(*map(spans, CANDIDATES))).otherwise(F.array().cast(_EMPTY))


def _in_blocks(search: Callable[[Column, Column], Column]) -> Column:
    """``search(block, lead)`` for each of a row's ``_blocks``."""
    def one(block: Column, k: Column) -> Column:
        return search(block, F.coalesce(F.right(F.get("_blocks", k - 1), F.lit(CONTEXT_CHARS)), F.lit("")))

    return F.transform("_blocks", one)


def with_blocks(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_blocks``, which joined give the text."""
    return docs.withColumn("_blocks", F.regexp_extract_all("text", F.lit(BLOCK), F.lit(0)))


def vote_posteriors(counts: dict[int, int], rounds: int = 50) -> dict[int, float]:
    """Probability that a candidate is of its kind for each pattern of votes, by expectation-maximisation.

    Each labeler votes yes with one probability on true candidates and another on
    others. Both start from a fair labeler and have a weak prior there.
    """
    hit, false, share = [0.8] * LABELERS, [0.1] * LABELERS, 0.5
    posterior: dict[int, float] = {}
    for _ in range(rounds):
        for votes in counts:
            yes, no = share, 1 - share
            for k in range(LABELERS):
                voted = votes >> k & 1
                yes *= hit[k] if voted else 1 - hit[k]
                no *= false[k] if voted else 1 - false[k]
            posterior[votes] = yes / (yes + no)
        good = sum(n * posterior[v] for v, n in counts.items())
        bad = sum(counts.values()) - good
        share = (good + 5) / (good + bad + 10)
        for k in range(LABELERS):
            hit[k] = (sum(n * posterior[v] for v, n in counts.items() if v >> k & 1) + 8) / (good + 10)
            false[k] = (sum(n * (1 - posterior[v]) for v, n in counts.items() if v >> k & 1) + 1) / (bad + 10)
    return posterior


def train(counts: dict[int, int], rounds: int = 300) -> list[float]:
    """Weights of a logistic classifier on the signs, the last one constant, from the counts of their patterns."""
    votes: dict[int, int] = {}
    for pattern, n in counts.items():
        votes[pattern % (1 << LABELERS)] = votes.get(pattern % (1 << LABELERS), 0) + n
    target = vote_posteriors(votes)
    weights, size = [1.0] * LABELERS + [0.0] * SHAPES + [-1.5], sum(counts.values())
    rows = [([pattern >> k & 1 for k in range(LABELERS + SHAPES)] + [1], n / size, target[pattern % (1 << LABELERS)]) for pattern, n in counts.items()]
    for _ in range(rounds if size else 0):
        slope = [0.0] * len(weights)
        for values, n, label in rows:
            error = n * (label - 1 / (1 + math.exp(-sum(w * x for w, x in zip(weights, values, strict=True)))))
            slope = [s + error * x for s, x in zip(slope, values, strict=True)]
        weights = [w + s for w, s in zip(weights, slope, strict=True)]
    return weights


def trained_weights(docs: DataFrame) -> dict[str, list[float]]:
    """The weights of each kind's classifier, trained on all candidates in ``docs``."""
    found = F.flatten(_in_blocks(lambda block, lead: F.transform(_candidates(block, lead), lambda s: F.struct(s["kind"].alias("kind"), s["signs"].alias("signs")))))
    counts = with_blocks(docs.select("text")).select(F.explode(found).alias("at")).groupBy("at").count().collect()
    return {kind: train({row["at"]["signs"]: row["count"] for row in counts if row["at"]["kind"] == KINDS.index(kind)}) for kind in CANDIDATES}


def _personal(weights: dict[str, list[float]]) -> Callable[[Column, Column], Column]:
    """A search for all spans in a block: the fixed formats, and the candidates that the trained ``weights`` accept.

    A local phone number that overlaps a span of a fixed format is part of that.
    """
    def score(kind: str, s: Column) -> Column:
        *each, constant = weights[kind]
        return sum((F.lit(w) * s["signs"].bitwiseAND(F.lit(1 << k)).cast("boolean").cast("int") for k, w in enumerate(each)), F.lit(constant))

    def search(block: Column, lead: Column) -> Column:
        fixed = F.concat(*(_spans(block, kind) for kind in PATTERNS))

        def accepted(s: Column) -> Column:
            apart = ~F.exists(fixed, lambda f: (f["start"] < s["end"]) & (s["start"] < f["end"]))
            return F.when(s["kind"] == KINDS.index("secret"), score("secret", s) > 0).otherwise((score("local_phone", s) > 0) & apart)

        return F.concat(fixed, F.filter(_candidates(block, lead), accepted))

    return search


def personal_spans(weights: dict[str, list[float]]) -> Column:
    """All spans in a row's ``_blocks``, placed in the whole text, by kind as in KINDS and then by start."""
    starts = F.aggregate("_blocks", F.array(F.lit(0)), lambda at, block: F.concat(at, F.array(F.element_at(at, -1) + F.length(block))))

    def moved(spans: Column, at: Column) -> Column:
        # there is one start more than blocks, where the text ends
        return F.transform(
            F.coalesce(spans, F.array().cast(_EMPTY)),
            lambda s: F.struct(s["kind"].alias("kind"), (s["start"] + at).alias("start"), (s["end"] + at).alias("end")),
        )

    return F.array_sort(F.flatten(F.zip_with(_in_blocks(_personal(weights)), starts, moved)))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Counts and places of personal data in every text.

    ``spans`` lists ``kind:start:end`` in characters, the end exclusive;
    ``base_sha256`` is the digest of the same list without credentials and local
    phone numbers. A null
    text counts as empty and has no spans. Repeated rows are reported each.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = with_blocks(texts).select("doc_id", personal_spans(trained_weights(docs)).alias("found"))
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    fixed = F.filter("found", lambda s: s["kind"] < len(PATTERNS))
    return rows.select(
        "doc_id",
        *(number(kind) for kind in PATTERNS),
        F.sha2(listed(fixed), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def redact(docs: DataFrame) -> DataFrame:
    """``docs``, all columns, with every span in ``text`` replaced by its kind in angle brackets.

    Of overlapping spans the first is named. A null text stays null.
    """
    labels = F.array(*(F.lit(f"<{kind.upper()}>") for kind in KINDS))
    search = _personal(trained_weights(docs))

    def clean(block: Column, lead: Column) -> Column:
        def step(state: Column, span: Column) -> Column:
            fresh = span["start"] >= state["at"]
            gap = F.substring(block, state["at"] + 1, span["start"] - state["at"])
            added = F.when(fresh, F.concat(state["out"], gap, F.get(labels, span["kind"]))).otherwise(state["out"])
            return F.struct(F.greatest(state["at"], span["end"]).alias("at"), added.alias("out"))

        def finish(state: Column) -> Column:
            return F.concat(state["out"], F.substring(block, state["at"] + 1, F.length(block)))

        ordered = F.array_sort(F.transform(search(block, lead), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
        return F.aggregate(ordered, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step, finish)

    rows = with_blocks(docs.select(F.struct("*").alias("row"), "text"))
    cleaned = F.array_join(_in_blocks(clean), "").alias("text")
    return rows.select(*(cleaned if name == "text" else F.col("row").getField(name).alias(name) for name in docs.columns))


def personal_data_in_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data and credentials in every document."""
    return find_personal_data(documents(spark, sf_dir))
