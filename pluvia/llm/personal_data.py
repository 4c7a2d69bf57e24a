"""Personal data in texts: strict patterns, and a classifier trained by weak supervision.

Strict patterns find e-mail addresses, IP addresses, payment cards and international phone
numbers.  Other strings that may be personal (local phone numbers, written-out addresses,
account numbers) are candidates on which several labelers vote: patterns, word lists and
the words before the candidate.  Expectation-maximisation estimates from the votes alone how
far each labeler can be trusted, and so how probable each candidate is.  These probabilities
train a classifier on the candidates' form, context and votes, which makes the decision.
Everything is done by Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvia.llm.expressions import let
from pluvia.session import checkpoint_reliably

KINDS = ("email", "ip", "card", "phone", "other")

# Possessive repeats and the conditions on the character before keep the search linear.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
CANDIDATE = (
    r"(?<![\w.+/=-])[(0-9][0-9()./\x20-]{5,40}[0-9](?![\w=])"
    r"|(?<![\w.%+-])[\w.%+-]{2,64}\x20?(?:@|\(at\)|\[at\]|\x20at\x20)\x20?[\w-]{2,64}(?:(?:\.|\x20?(?:\(dot\)|\[dot\]|\x20dot\x20)\x20?)[\w-]{1,64}){0,4}(?:\.|\x20?(?:\(dot\)|\[dot\]|\x20dot\x20)\x20?)[A-Za-z]{2,24}"
)

# Words before a candidate that announce personal data, and words that announce something else.
PERSONAL_WORDS = "phone|telephone|tel|call|mobile|cell|fax|whatsapp|mail|email|e-mail|contact|iban|ssn|passport|account|telefon|handy|anruf|kontakt|téléphone|appelez|courriel|teléfono|móvil|correo|contacto"
OTHER_WORDS = "password|passwd|token|secret|key|hash|sha1|sha256|md5|version|isbn|issn|doi|page|pages|section|no|nr|id|order|item|seite|página"
# Ends of mail domains that are in common use.
DOMAINS = "com|net|org|edu|gov|io|info|de|fr|es|it|nl|uk|ch|at|be|eu|us|ca|mx|br|ar"


def find_all(text: Column, pattern: str) -> Column:
    """All matches as an array of ``start, stop, found``; places are code points from 0.

    Lengths of the pieces between the matches give the places, summed in log n passes.
    """

    def places(found: Column, pieces: Column) -> Column:
        steps = F.transform(found, lambda x, i: F.length(F.get(pieces, i)) + F.length(x))
        levels = F.sequence(F.lit(0), F.ceil(F.log2(F.size(found) + 1)).cast("int"))
        jump = lambda k: F.pow(F.lit(2.0), k).cast("int")
        ends = F.aggregate(levels, steps, lambda a, k: F.transform(a, lambda x, j: x + F.coalesce(F.get(a, j - jump(k)), F.lit(0))))
        return let(ends, lambda e: F.transform(found, lambda x, i: F.struct((F.get(e, i) - F.length(x)).alias("start"), F.get(e, i).alias("stop"), x.alias("found"))))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return let(found, lambda f: F.when(F.size(f) > 0, let(F.split(text, pattern, -1), lambda p: places(f, p))).otherwise(_none()))


def _none() -> Column:
    return F.array().cast("array<struct<start: int, stop: int, found: string>>")


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a payment card number is right."""
    n = F.length(digits)

    def value(i: Column) -> Column:
        d = F.substring(digits, n - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))

    return F.aggregate(F.transform(F.sequence(F.lit(0), n - 1), value), F.lit(0), lambda s, x: s + x) % 10 == 0


def strict_spans(text: Column) -> Column:
    """``start, stop, found, kind`` of all matches of the strict patterns, by kind and then start."""

    def of(kind: str, possible: Column, pattern: str, valid) -> Column:
        found = F.when(possible, F.filter(find_all(text, pattern), lambda s: valid(s["found"]))).otherwise(_none())
        return F.transform(found, lambda s: F.struct(s["start"], s["stop"], s["found"], F.lit(kind).alias("kind")))

    between = lambda low, high: lambda x: F.length(_digits(x)).between(low, high)
    card = lambda x: let(_digits(x), lambda d: F.when(F.length(d).between(13, 19), passes_luhn(d)).otherwise(False))
    return F.concat(
        of("email", F.contains(text, F.lit("@")), EMAIL, lambda x: F.lit(True)),
        of("ip", text.rlike(r"[0-9]\.[0-9]++\.[0-9]"), IP, lambda x: x.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
        of("card", text.rlike(r"[0-9](?:[\x20-]?[0-9]){12}"), CARD, card),
        of("phone", text.rlike(r"\+[0-9]"), PHONE, between(9, 15)),
    )


def candidates(text: Column) -> Column:
    """Strings that may be personal data, with up to 24 characters before them as ``before``."""
    before = lambda s: F.lower(F.substring(text, F.greatest(F.lit(1), s["start"] - 23), F.least(s["start"], F.lit(24))))
    possible = text.rlike(r"[0-9][0-9()./\x20-]{5,40}[0-9]|@|\bat\b")
    found = F.when(possible, find_all(text, CANDIDATE)).otherwise(_none())
    return F.transform(found, lambda s: F.struct(s["start"], s["stop"], s["found"], before(s).alias("before")))


def votes(c: Column) -> Column:
    """The labelers' votes on a candidate: 2 personal, 0 not personal, 1 no opinion."""
    x, before, n = c["found"], c["before"], F.length(_digits(c["found"]))
    vote = lambda yes, no: F.when(yes, 2).when(no, 0).otherwise(1)
    number = ~x.rlike(r"\p{L}")
    return F.array(
        vote(x.rlike(r"^\(?[2-9][0-9]{2}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}$|^0[0-9]{1,4}[\x20/-][0-9\x20-]{5,}$|^[0-9]{3}-[0-9]{2}-[0-9]{4}$"), x.rlike(r"^[0-9]{1,4}([./-])[0-9]{1,2}\1[0-9]{1,4}$")),
        vote(x.rlike(rf"(?i)(?:@|[(\[]at[)\]]|\x20at\x20.*\bdot\b).*\b(?:{DOMAINS})$"), x.rlike(r"\x20at\x20[\w.-]+$")),
        vote(before.rlike(rf"(?:^|\W)(?:{PERSONAL_WORDS})\W{{0,3}}$"), before.rlike(rf"(?:^|\W)(?:{OTHER_WORDS})\W{{0,3}}$")),
        vote(number & n.between(9, 15) & x.rlike(r"[0-9][\x20().-]+[0-9]"), number & (n.between(1, 6) | (n > 19))),
        vote(x.rlike(rf"{EMAIL}$"), x.rlike(r"^[0-9]+(?:\.[0-9]+)?$")),
    )


def features(c: Column) -> Column:
    """What the classifier sees of a candidate: its form, its length, the word before it and the votes.

    Rare forms have the votes in common with frequent ones.
    """
    form = F.regexp_replace(F.regexp_replace(F.regexp_replace(c["found"], "[0-9]+", "9"), r"[^\W0-9_]+", "a"), r"\x20+", "_")
    word = F.regexp_extract(c["before"], r"(\w*)\W*$", 1)
    hashed = lambda name, value, n: F.concat(F.lit(name), F.pmod(F.xxhash64(value), F.lit(n)).cast("string"))
    own = F.array(hashed("form", form, 256), hashed("word", word, 256), F.concat(F.lit("digits"), F.least(F.length(_digits(c["found"])), F.lit(20)).cast("string")))
    cast = F.transform(votes(c), lambda v, k: F.when(v != 1, F.concat_ws("_", F.lit("vote"), k.cast("string"), v.cast("string"))))
    return F.concat(own, F.array_compact(cast))


def estimate_truth(patterns: DataFrame, rounds: int = 25) -> DataFrame:
    """The probability ``p`` that candidates with each combination of ``votes`` are personal.

    ``patterns`` has ``votes`` and their number ``n``, a few hundred rows at most.  Each round
    of expectation-maximisation takes the labelers' reliabilities from the probabilities and
    the probabilities from the reliabilities; it starts from the mean vote.  Having no opinion
    says nothing, or kinds of candidates would be told apart instead of personal ones.
    """
    total = lambda a, value: F.aggregate(a, F.lit(0.0), lambda s, x: s + value(x))
    sigmoid = lambda x: 1 / (1 + F.exp(-x))

    def improve(rows: Column) -> Column:
        def with_sums(sums: Column) -> Column:
            def trust(labeler: Column) -> Column:
                own = lambda r: (F.get(r["votes"], labeler) - 1) * r["n"]  # 0 without an opinion
                right = total(rows, lambda r: F.when(own(r) > 0, own(r) * r["p"]).otherwise(-own(r) * (1 - r["p"])))
                wrong = total(rows, lambda r: F.when(own(r) > 0, own(r) * (1 - r["p"])).otherwise(-own(r) * r["p"]))
                return F.log((right + 1) / (wrong + 1))

            labelers = F.sequence(F.lit(0), F.size(F.get(rows, F.lit(0))["votes"]) - 1)
            table = F.transform(labelers, trust)

            def updated(t: Column) -> Column:
                score = lambda r: total(F.transform(r["votes"], lambda v, k: (v - 1) * F.get(t, k)), lambda x: x)
                return F.transform(rows, lambda r: F.struct(r["votes"].alias("votes"), r["n"].alias("n"), sigmoid(score(r)).alias("p")))

            return let(table, updated)

        return let(F.struct(total(rows, lambda r: r["n"] * r["p"]).alias("yes"), total(rows, lambda r: r["n"] * (1 - r["p"])).alias("no")), with_sums)

    mean = total(F.col("votes"), lambda v: v - 1.0)
    start = patterns.select("votes", F.col("n").cast("double").alias("n"), sigmoid(2 * mean).alias("p"))
    rows = start.agg(F.array_sort(F.collect_list(F.struct("votes", "n", "p"))).alias("rows")).filter("size(rows) > 0")
    final = F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), F.col("rows"), lambda s, _: improve(s))
    return rows.select(F.explode(final).alias("r")).select("r.votes", "r.p")


def train_span_classifier(docs: DataFrame, text_col: str = "text") -> dict[str, float]:
    """Log-odds of each feature, from the estimated truth of all candidates of the corpus.

    There are at most some hundred features, whatever the size of the corpus.
    """
    found = docs.select(F.explode(candidates(F.coalesce(F.col(text_col).cast("string"), F.lit("")))).alias("c"))
    named = found.select(votes(F.col("c")).alias("votes"), F.explode(F.concat(F.array(F.lit("all")), features(F.col("c")))).alias("feature"))
    counts = checkpoint_reliably(named.groupBy("votes", "feature").agg(F.count("*").alias("n")))
    truth = estimate_truth(counts.filter("feature = 'all'"))
    yes, no = F.sum(F.col("n") * F.col("p")), F.sum(F.col("n") * (1 - F.col("p")))
    sums = counts.join(truth, "votes").groupBy("feature").agg(yes.alias("yes"), no.alias("no"))
    odds = {r[0]: r[1] for r in sums.select("feature", F.log((F.col("yes") + 1) / (F.col("no") + 1))).collect()}
    # Of the total the prior odds remain, of each feature its likelihood ratio.
    return {name: x if name == "all" else x - odds["all"] for name, x in odds.items()}


def find_personal_data(docs: DataFrame, weights: dict[str, float], id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.95) -> DataFrame:
    """One row for each document: ``doc_id, spans``, an array of ``start, stop, found, kind``.

    The spans of the strict patterns come first, by kind and then start; candidates that the
    classifier finds personal follow as ``other``, unless they overlap one of these.  Places are
    code points, the end exclusive.  A null or empty text has no spans.  Rows with repeated or
    null ids are kept as they are, and other columns are ignored.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    table = F.create_map(*[F.lit(x) for pair in ({"all": -9.0} | weights).items() for x in pair])

    def personal(c: Column) -> Column:
        score = F.aggregate(features(c), table[F.lit("all")], lambda s, f: s + F.coalesce(table[f], F.lit(0.0)))
        return 1 / (1 + F.exp(-score)) > threshold

    def with_strict(t: Column) -> Column:
        free = lambda c, strict: ~F.exists(strict, lambda s: (s["start"] < c["stop"]) & (c["start"] < s["stop"]))
        others = lambda strict: F.transform(
            F.filter(candidates(t), lambda c: free(c, strict) & personal(c)), lambda c: F.struct(c["start"], c["stop"], c["found"], F.lit("other").alias("kind"))
        )
        return let(strict_spans(t), lambda strict: F.concat(strict, others(strict)))

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), let(text, with_strict).alias("spans"))
