"""Personal data in whole texts, with column functions only.

Strict patterns find well-formed addresses and numbers. Looser patterns
propose further, partly overlapping spans, and boosted trees judge these by
their format alone. The trees learn from spans whose surroundings or checks
tell what they are: a word such as "phone" or a plus sign before them, a right
check digit, or letters that they are stuck to. None of this is shown to the
trees, so they know the same formats where nothing around gives them away.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.stored import stored

KINDS = ("email", "ip", "card", "phone")
# Possessive quantifiers keep the matcher linear and off the call stack on long
# runs. A match may start where the last one ended or where its run of characters starts.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9](?:[\x20().-]*+[0-9])++",
}
PROPOSALS = {
    "likely_number": r"(?:\G|(?<![0-9]))[0-9](?:[\x20()./-]{0,2}+[0-9]){6,}+",
    "likely_email": r"(?i)(?:\G|(?<![a-z0-9._%+-]))[a-z0-9._%+-]++\x20?(?:@|[(\[]at[)\]])\x20?[a-z0-9-]++"
                    r"(?:(?:\.|\x20\.\x20|\x20?[(\[]dot[)\]]\x20?)[a-z0-9-]++)++",
}
NEEDS = {"email": "@", "phone": r"\+", "likely_email": r"@|(?i:[(\[]at[)\]])"}
CUE = r"(?i)\b(?:(?:tele|cell)?phone|tel|call|fax|mobile|e?-?mail|contact|card|account|ssn)(?:\x20(?:number|no|at))?[^a-z0-9]{0,4}$"
OTHER_CUE = r"(?i)\b(?:order|invoice|version|page|isbn|token|total|id|ref|item|part|serial)(?:\x20(?:number|no))?[^a-z0-9]{0,4}$"
DATE = r"^(?:(?:19|20)[0-9]{2}([./-])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([./-])[0-9]{1,2}\2(?:19|20)[0-9]{2})(?![0-9])"
LEAST_DIGITS, MOST_DIGITS = 7, 19

#: Proposed spans that the trees learn from at most, half of them to set the threshold.
SAMPLE_SPANS = 20_000
TREES, DEPTH = 12, 3
LEAST_PRECISION = 0.95


def _found(text: str, kind: str, pattern: str) -> Column:
    """All matches as an array of (kind, start, end, value); positions count characters."""
    gaps = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                      lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))

    def span(at: Column, x: Column) -> Column:
        start = at + x["gap"]
        return F.struct(F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(x["value"])).alias("end"),
                        x["value"].alias("value"))

    none = "cast(array() as array<struct<kind:string,start:int,end:int,value:string>>)"
    spans = F.aggregate(
        gaps, F.struct(F.lit(0).alias("at"), F.expr(none).alias("spans")),
        lambda s, x: F.struct((s["at"] + x["gap"] + F.coalesce(F.length(x["value"]), F.lit(0))).alias("at"),
                              F.when(x["value"].isNull(), s["spans"])
                              .otherwise(F.concat(s["spans"], F.array(span(s["at"], x)))).alias("spans")),
        lambda s: s["spans"])
    return F.when(F.col(text).rlike(NEEDS.get(kind, "[0-9]")), spans).otherwise(F.expr(none))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def place(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + place(i)) % 10 == 0


def _valid(span: Column) -> Column:
    value, kind = span["value"], span["kind"]
    digits = _digits(value)
    n = F.length(digits)
    small = F.forall(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike(
        "^(?:|[0-9]{1,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$"))
    return F.when(kind == "ip", small).when(kind == "card", F.when(n.between(13, 19), _passes_luhn(digits)).otherwise(False)) \
        .when(kind == "phone", n.between(9, 15)).otherwise(True)


def _numbers_in(run: Column, text: str) -> Column:
    """All numbers of 7 to 19 digits that are made of neighbouring groups of a run of digit groups.

    ``scraps`` counts the run's digits left over on either side, if too few for a number of their own.
    """
    pieces = F.zip_with(F.split(run["value"], "[0-9]+", -1), F.regexp_extract_all(run["value"], F.lit("[0-9]+"), F.lit(0)),
                        lambda gap, digits: F.struct(F.length(gap).alias("gap"), F.length(digits).alias("n")))
    none = "cast(array() as array<struct<start:int,end:int,before:int,upto:int>>)"

    def group(s: Column, x: Column) -> Column:
        start = s["at"] + x["gap"]
        return F.struct(start.alias("start"), (start + x["n"]).alias("end"), s["digits"].alias("before"),
                        (s["digits"] + x["n"]).alias("upto"))

    groups = F.aggregate(
        F.filter(pieces, lambda x: x["n"].isNotNull()),
        F.struct(run["start"].alias("at"), F.lit(0).alias("digits"), F.expr(none).alias("groups")),
        lambda s, x: F.struct((s["at"] + x["gap"] + x["n"]).alias("at"), (s["digits"] + x["n"]).alias("digits"),
                              F.concat(s["groups"], F.array(group(s, x))).alias("groups")),
        lambda s: s["groups"])
    plus = F.substring(F.col(text), run["start"], F.lit(1)) == "+"

    def scrap(n: Column) -> Column:
        return F.when(n < LEAST_DIGITS, n).otherwise(0)

    def between(all_groups: Column) -> Column:
        total = F.element_at(all_groups, -1)["upto"]

        def from_group(first: Column, i: Column) -> Column:
            # What follows a country code is a whole number too, as it is written locally.
            local = (run["start"] > 0) & plus & (i == 1) & (first["before"] <= 3)
            return F.transform(F.slice(all_groups, i + 1, MOST_DIGITS), lambda last: F.struct(
                run["kind"].alias("kind"), first["start"].alias("start"), last["end"].alias("end"),
                F.substring(F.col(text), first["start"] + 1, last["end"] - first["start"]).alias("value"),
                (last["upto"] - first["before"]).alias("digits"),
                (F.when(local, 0).otherwise(scrap(first["before"])) + scrap(total - last["upto"])).alias("scraps"),
                ((run["start"] > 0) & plus & ((i == 0) | local) & (last["upto"] == total)).alias("after_plus")))

        return F.filter(F.flatten(F.transform(all_groups, from_group)), lambda s: s["digits"].between(LEAST_DIGITS, MOST_DIGITS))

    # The groups are bound to a name by a list of one, so they are made once for each run.
    return F.flatten(F.transform(F.array(groups), between))


def _is_card(span: Column) -> Column:
    return F.when(span["digits"].between(13, 19), _passes_luhn(_digits(span["value"]))).otherwise(False)


def _judged(span: Column, text: str) -> Column:
    """A proposed span with what its surroundings and checks say, and its format for the trees.

    ``possible`` tells whether it can be personal data at all, ``known``
    whether it is (1), is not (0), or nothing tells (null). ``rank`` decides
    between overlapping spans.
    """
    value, email = span["value"], span["kind"] == "likely_email"
    before = F.substring(F.col(text), F.greatest(F.lit(1), span["start"] - 23), F.least(span["start"], F.lit(24)))
    after = F.substring(F.col(text), span["end"] + 1, F.lit(1))
    stuck = ~email & (before.rlike(r"[\p{L}_=\"'][(]?$") | after.rlike(r"[\p{L}_\"']"))
    card, cue = _is_card(span), before.rlike(CUE)
    numeric = ~value.rlike(DATE) & ((span["digits"] <= 15) | card)
    possible = F.when(email, value.rlike(r"(?i)(?:[^a-z0-9-][a-z]{2,}|xn--[a-z0-9-]+)$")).otherwise(numeric & ~stuck)
    known = F.when(email, F.when(cue | _overlaps(span, "_base"), 1.0)) \
        .when(stuck | _overlaps(span, F.filter("_base", lambda b: b["kind"] == "ip")), 0.0) \
        .when(numeric & (cue | span["after_plus"] | (card & (span["scraps"] == 0))), 1.0) \
        .when(~numeric | (span["scraps"] > 0) | before.rlike(OTHER_CUE), 0.0)
    groups = F.regexp_extract_all(value, F.lit("[0-9]+"), F.lit(0))
    form = [email.cast("int"), F.when(email, 0).otherwise(span["digits"]), F.when(email, 0).otherwise(F.size(groups)),
            F.when(email, 0).otherwise(F.length(F.element_at(groups, -1))), span["scraps"],
            F.when(email, 0).otherwise(F.length(F.regexp_replace(value, "[^.]", "")))]
    return F.struct(span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
                    possible.alias("possible"), known.alias("known"), (possible & cue).alias("cue"),
                    (F.when(card, 1000).otherwise(0) - 20 * span["scraps"] + span["digits"]).alias("rank"),
                    F.array(*[c.cast("double") for c in form]).alias("form"))


@dataclass
class SpanJudge:
    """Boosted trees as nested conditions on a span's format, and the least margin that counts as personal data."""

    trees: list[tuple[float, tuple]]
    threshold: float

    def accepts(self, form: Column) -> Column:
        return _margin(self.trees, form) >= self.threshold


def _tree(node) -> tuple:
    if node.numDescendants() == 0:
        return (node.prediction(),)
    return node.split().featureIndex(), node.split().threshold(), _tree(node.leftChild()), _tree(node.rightChild())


def _margin(trees: list[tuple[float, tuple]], form: Column) -> Column:
    def value(node: tuple) -> Column:
        if len(node) == 1:
            return F.lit(float(node[0]))
        feature, cut, left, right = node
        return F.when(form[feature] <= cut, value(left)).otherwise(value(right))

    total = F.lit(0.0)
    for weight, tree in trees:
        total = total + F.lit(float(weight)) * value(tree)
    return total


def _overlaps(span: Column, others: Column | str) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def _with_spans(docs: DataFrame, text: str) -> DataFrame:
    """Add ``_base``, the well-formed spans, and ``_proposed``, the looser ones."""
    docs = docs.withColumn("_text", F.coalesce(F.col(text).cast("string"), F.lit("")))
    docs = docs.withColumn("_matches", F.concat(*[_found("_text", k, PATTERNS[k]) for k in KINDS]))
    docs = docs.withColumn("_base", F.filter("_matches", _valid)).drop("_matches")
    email = F.transform(_found("_text", "likely_email", PROPOSALS["likely_email"]), lambda s: F.struct(
        *[s[c].alias(c) for c in ("kind", "start", "end", "value")], F.lit(0).alias("digits"), F.lit(0).alias("scraps"),
        F.lit(False).alias("after_plus")))
    numbers = F.flatten(F.transform(_found("_text", "likely_number", PROPOSALS["likely_number"]),
                                    lambda run: _numbers_in(run, "_text")))
    return docs.withColumn("_proposed", F.transform(F.concat(numbers, email), lambda s: _judged(s, "_text")))


def _best_apart(spans: Column) -> Column:
    """Of spans that overlap, the one of higher rank; the earlier one if equal."""
    def add(chosen: Column, span: Column) -> Column:
        last = F.try_element_at(chosen, F.lit(-1))
        return F.when(last.isNull() | (last["end"] <= span["start"]), F.concat(chosen, F.array(span))) \
            .when(span["rank"] > last["rank"], F.concat(F.slice(chosen, 1, F.size(chosen) - 1), F.array(span))) \
            .otherwise(chosen)

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"], s["rank"])))
    return F.aggregate(ordered, F.expr("cast(array() as array<struct<start:int,end:int,kind:string,rank:int>>)"), add)


def fit_span_judge(docs: DataFrame, text: str = "text") -> SpanJudge | None:
    """Train the trees on a bounded sample of spans that are known to be personal data or not; none without both."""
    spans = _with_spans(docs.select(text), text).where(F.size("_proposed") > 0).select(
        "_text", F.explode("_proposed").alias("span")).where("span.known is not null")
    sample = spans.select(F.col("span.known").alias("label"), F.xxhash64("_text", "span.start", "span.end").alias("order"),
                          F.col("span.form").alias("form"))
    sample = stored(sample.orderBy("order").limit(SAMPLE_SPANS), "proposed-spans")
    fold = F.pmod("order", F.lit(2))
    train = sample.where(fold == 0).select("label", array_to_vector("form").alias("features"))
    if train.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1).fit(train)
    trees = [(w, _tree(t._java_obj.rootNode() if hasattr(t, "_java_obj") else t._call_java("rootNode")))
             for w, t in zip(model.treeWeights, model.trees)]
    margins = sample.where(fold == 1).groupBy(_margin(trees, F.col("form")).alias("margin")).agg(
        F.sum("label"), F.count(F.lit(1))).orderBy(F.desc("margin")).collect()  # at most the sample
    threshold, right, total = float("inf"), 0.0, 0
    for margin, good, n in margins:
        right, total = right + good, total + n
        if right >= LEAST_PRECISION * total:
            threshold = margin
    return SpanJudge(trees, threshold)


def find_private_data(docs: DataFrame, judge: SpanJudge | None, text: str = "text", spans: str = "private") -> DataFrame:
    """Add the personal data of each text as an array of (kind, start, end), by kind, then start.

    Kinds: email, ip, card and phone for well-formed ones; ``likely_number``
    and ``likely_email`` for looser forms that do not overlap the former and
    that the judge accepts or a word before them names. Null and empty texts
    have none.
    """
    rest = [c for c in docs.columns if c != spans]
    docs = _with_spans(docs, text)
    if judge:
        docs = docs.withColumn("_more", _best_apart(F.filter("_proposed", lambda s: s["possible"] & ~_overlaps(s, "_base")
                                                             & (s["cue"] | judge.accepts(s["form"])))))
        more = [F.expr(f"filter(_more, s -> s.kind = '{kind}')") for kind in PROPOSALS]
    else:
        more = []
    found = F.concat(*[F.transform(x, lambda s: F.struct(s["kind"], s["start"], s["end"])) for x in ("_base", *more)])
    return docs.withColumn(spans, found).select(*rest, spans)
