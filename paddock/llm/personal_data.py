"""Personal data found by fixed patterns and by labelers whose votes are weighed without labels.

Patterns for e-mail addresses, IP addresses, card and phone numbers give the base spans.
Wider patterns propose more: phone numbers without a country code, street addresses, names of
people, and strings that may be keys, passwords or document numbers. Labelers vote on each
candidate: its form, a gazetteer, the words and signs before it, and the mix of its characters.
For each kind, expectation-maximisation over the counts of all vote combinations estimates how
often each labeler says what; the resulting probabilities train a naive Bayes classifier over
features of the string, which decides.
All work on texts is done by SQL functions; only tables of counts, bounded by the number
of vote and feature values, reach the driver.
"""

from __future__ import annotations

from math import exp, log

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

def _text(name: str) -> str:
    return "'" + name.replace("\\", "\\\\").replace("'", "\\'") + "'"


KINDS = ["email", "ip", "card", "phone"]
ADDED = "secret"

# The patterns are possessive and start only where a match can, so that long runs of digits or letters take linear time.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # A whole run of digits with single spaces or hyphens between them, if it has 12 to 19.
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Words that announce a secret right behind them.
ANNOUNCED = r"password|passwd|passcode|pwd|pin|token|secret|key|login|ssn|passport|licence no|iban|account"
# Strings with a digit, of eight characters or more, or of four or more where a word announces them.
CANDIDATE = (r"(?<![A-Za-z0-9_@.+/-])(?=[A-Za-z_+/-]*+[0-9])(?:[A-Za-z0-9_+/-]{8,}+"
             rf"|(?<=\b(?i:{ANNOUNCED})(?:\x20is)?\x20?[=:]?\x20?[\"']?)[A-Za-z0-9_+/-]{{4,7}}+(?![A-Za-z0-9_+/-]))(?![@.][A-Za-z0-9])")

STREETS = r"Street|St|Avenue|Ave|Road|Rd|Boulevard|Blvd|Lane|Ln|Drive|Court|Square"
PHONE_WORDS = r"\b(?i:phone|telephone|tel|call|fax|mobile|cell)(?:\x20(?:number|no|me|us))?(?:\x20(?:at|is|on))?[.:#]{0,2}\x20?"
# Three digits, three and four, perhaps behind a 1.
NORTH_AMERICAN = r"(?:1[\x20.-])?(?:\([2-9][0-9]{2}\)[\x20-]?|[2-9][0-9]{2}[.-])[2-9][0-9]{2}[\x20.-][0-9]{4}"
# Capitalised words that often stand before a name but aren't part of it.
BEFORE_NAMES = "Mr|Mrs|Ms|Miss|Dr|Prof|Sir|Dear|Contact|Call|Ask|Email|From|By|With|And|The|Hello|Hi|Meet|When|But|If"
# Common given names, in several languages.
GIVEN_NAMES = """
    Aisha Alexander Ali Alice Amanda Amy Ana Andrea Andrew Angela Anna Anne Antonio Barbara Benjamin Brian Carlos Carol Catherine Charles
    Christina Christopher Claire Daniel David Deborah Diego Donald Edward Elena Elizabeth Emily Emma Eric Fatima Francesco Frank Gary George
    Hannah Hans Helen Henry Hiroshi Ibrahim Ivan Jack Jacob James Jane Jason Jean Jennifer Jessica John Jonathan Jorge Jose Joseph Juan Julia
    Karen Karl Kenneth Kevin Klaus Laura Lisa Lucas Luis Margaret Maria Marie Mark Martin Mary Matthew Michael Michelle Miguel Mohammed Nancy
    Nicole Olga Oliver Pablo Patricia Patrick Paul Pedro Peter Philippe Pierre Priya Rachel Raj Rebecca Richard Robert Ruth Samuel Sandra Sarah
    Sofia Stefan Stephen Steven Susan Thomas Timothy Victoria William Wolfgang Yuki
""".split()

CAPITALISED = r"\p{Lu}\p{Ll}+[\x20-]\p{Lu}"  # a text without this has no names
# What may be personal beside the base spans. The labelers decide, so these match more than that.
CANDIDATES = {
    "phone": rf"(?=[(0-9])(?:(?<![A-Za-z0-9_.+/-]){NORTH_AMERICAN}(?![A-Za-z0-9_/-]|\.[0-9])"
             rf"|(?<![0-9])(?<={PHONE_WORDS})\(?[0-9]++(?:[\x20().-]{{1,2}}[0-9]++)*+"
             r"|(?<![A-Za-z0-9_.+/-])\(?0[0-9]{1,4}\)?(?:[\x20.-][0-9]{2,4}+){2,4}+(?![A-Za-z0-9_/-]|\.[0-9]))",
    "address": rf"(?=[0-9])(?<![A-Za-z0-9_.,/-])[0-9]{{1,5}}[A-Za-z]?(?:(?:\x20[A-Z][a-z]++){{1,3}}?\x20(?:{STREETS})(?![A-Za-z])|(?:\x20[A-Z][a-z]++){{2,3}}+)",
    "name": rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}_@'-])(?!(?:{BEFORE_NAMES})\b)\p{{Lu}}\p{{Ll}}++(?:[\x20-]\p{{Lu}}(?:'\p{{Lu}})?\p{{Ll}}++){{1,2}}+(?![\p{{L}}\p{{N}}_@])",
    ADDED: CANDIDATE,
}

VALID = {
    "email": "true",
    "ip": r"x.value rlike '^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])([.]0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$'",
    # Luhn: from the right, every second digit is doubled and its own digits are summed.
    "card": """aggregate(transform(split(reverse(regexp_replace(x.value, '[^0-9]', '')), ''), (d, i) ->
        case when i % 2 = 0 then int(d) when int(d) > 4 then 2 * int(d) - 9 else 2 * int(d) end), 0, (a, d) -> a + d) % 10 = 0""",
    "phone": "length(regexp_replace(x.value, '[^0-9]', '')) between 9 and 15",
}

# Each labeler says 1 (personal), -1 (not) or 0 (nothing) about x.value of the kind x.kind, with the text before it in x.context.
LABELERS = {
    "pattern": {
        "phone": rf"""case when x.value rlike {_text(f'^{NORTH_AMERICAN}$')} then 1
            when x.value rlike '^([0-9]{{4}}[.-][0-9]{{1,2}}[.-][0-9]{{1,2}}|[0-9]{{1,2}}[.-][0-9]{{1,2}}[.-][0-9]{{4}})$' then -1 else 0 end""",
        "address": "case when x.value rlike '^(1[5-9]|20)[0-9]{2} ' then -1 else 0 end",  # more likely a year
        "name": rf"case when x.value rlike '({STREETS}|University|Company|Institute|Museum|Prix|City|River|Park)$' then -1 else 0 end",
        ADDED: r"""case when x.value rlike '^(AKIA[0-9A-Z]{16}|(?=[0-9]*[a-f])[0-9a-f]{16,}|[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30})$' then 1
            when x.value rlike '^[0-9]{4}-[0-9]{2}(-[0-9]{2})?$|^[0-9/-]+$|^[A-Za-z]+-?[0-9]{1,4}$' then -1 else 0 end""",
    },
    "gazetteer": {
        "phone": f"case when x.context rlike {_text(PHONE_WORDS + '$')} then 1 else 0 end",
        "address": f"case when x.value rlike ' ({STREETS})$' then 1 else -1 end",
        "name": rf"case when x.value rlike '^({'|'.join(GIVEN_NAMES)})\\b' then 1 else -1 end",
        ADDED: rf"case when lower(x.context) rlike '({ANNOUNCED})( is)?\\W*$' then 1 else 0 end",
    },
    "context": {
        "phone": r"case when x.context rlike '(?i)(page|version|chapter|isbn|since|[$€£])\\s?$' then -1 when x.context rlike ':\\s?$' then 1 else 0 end",
        "address": r"""case when x.context rlike '(?i)\\b(at|address|home|live|lives|moved to)\\W*$' then 1
            when x.context rlike '(?i)\\b(the|in|since|until|of)\\s$' then -1 else 0 end""",
        "name": r"""case when x.context rlike '(?i)\\b((mr|mrs|ms|miss|dr|prof)[.]?|(dear|name is|named|contact|ask|call|regards|signed|by|i am)[:,]?)\\s$' then 1
            when x.context rlike '(?i)\\b(the|a|an|in|at)\\s$' then -1 else 0 end""",
        ADDED: r"""case when x.context rlike '[=:]\\s*["\']?$' then 1 when x.context rlike '(?i)(page|version|chapter|model|in|since)\\s$' then -1 else 0 end""",
    },
    "mixture": {
        "phone": "case when length(regexp_replace(x.value, '[^0-9]', '')) in (10, 11) then 1 else 0 end",
        "address": "0",
        "name": r"case when x.value rlike '\\b(\\w+)\\W\\1\\b' then -1 else 0 end",
        ADDED: "case when x.switches >= 4 then 1 when x.switches <= 1 then -1 else 0 end",
    },
}
LETTERS = "case when x.value rlike '^[0-9a-f]+$' then 0 when x.value rlike '^[0-9A-Z]+$' then 1 when x.value rlike '^[0-9+/-]+$' then 2 else 3 end"
SIGN = r"""case when x.context rlike '["\'=:]\\s?$' then 1 when x.context rlike '[(/#]$' then 2 else 0 end"""
FEATURES = {
    "length": {k: "least(int(log2(length(x.value))), 7)" for k in CANDIDATES},
    "switches": {ADDED: "least(x.switches, 8)"},
    "letters": {ADDED: LETTERS},
    "form": LABELERS["pattern"],
    "announced": LABELERS["gazetteer"],
    "before": {k: LABELERS["context"][k] for k in ("phone", "address", "name")},
    "sign": {ADDED: SIGN},
}


def _by_kind(values: dict[str, str]) -> str:
    """SQL for the value of a labeler or feature, which is 0 for kinds that don't have it."""
    return f"case x.kind {' '.join(f'when {_text(k)} then {v}' for k, v in values.items())} else 0 end"


CONTEXT = 24
RUN = 256  # lengths are summed by runs, so that many matches in one text take little more time each than few


def matches(kind: str, pattern: str) -> str:
    """SQL for all matches of a pattern in ``text`` as structs of kind, start, value and the characters before, in code points.

    What lies between the matches gives their places.
    """
    p, total = _text(pattern), "0, (a, g) -> a + g"
    return f"""case when text rlike {p} then
        transform(transform(transform(array(struct(regexp_extract_all(text, {p}, 0) as found,
                transform(split(text, {p}, -1), s -> struct(length(s) as size, right(s, {CONTEXT}) as tail)) as gaps)),
            m -> struct(m.found, m.gaps, transform(m.found, (v, i) -> m.gaps[i].size + length(v)) as steps)),
            m -> struct(m.found, m.gaps, m.steps, transform(sequence(0, int(size(m.steps) div {RUN})),
                r -> aggregate(slice(m.steps, r * {RUN} + 1, {RUN}), {total})) as runs)), m ->
          transform(m.found, (v, i) -> struct('{kind}' as kind, m.gaps[i].size + aggregate(slice(m.runs, 1, int(i div {RUN})), {total})
            + aggregate(slice(m.steps, int(i div {RUN}) * {RUN} + 1, i % {RUN}), {total}) as start, v as value,
            right(concat(coalesce(get(m.found, i - 1), ''), m.gaps[i].tail), {CONTEXT}) as context)))[0]
        else array() end"""


def _spans(found: str, condition: str) -> str:
    return f"""transform(filter({found}, x -> {condition}),
        x -> struct(x.start as start, x.kind as kind, x.start + length(x.value) as end))"""


def base_spans() -> Column:
    """The valid spans of the fixed patterns by start, then kind in the order of ``KINDS``."""
    place = "array_position(array({}), x.kind)".format(", ".join(f"'{k}'" for k in KINDS))
    every = "concat({})".format(", ".join(_spans(matches(k, PATTERNS[k]), VALID[k]) for k in KINDS))
    return F.expr(f"transform(array_sort(transform({every}, x -> struct(x.start, {place} as place, x.kind, x.end))), "
                  "x -> struct(x.start as start, x.kind as kind, x.end as end))")


def _candidates() -> Column:
    """Strings that may be personal, outside the base spans, with the characters before them."""
    sized = "x.kind != 'phone' or length(regexp_replace(x.value, '[^0-9]', '')) between 7 and 15"
    every = ", ".join(f"if(text rlike {_text(CAPITALISED if k == 'name' else '[0-9]')}, {matches(k, p)}, array())" for k, p in CANDIDATES.items())
    return F.expr(f"""transform(filter(concat({every}), x -> ({sized}) and not exists(base, b -> b.start < x.start + length(x.value) and b.end > x.start)),
        x -> struct(x.kind as kind, x.start as start, x.value as value, x.context as context,
            if(x.kind = '{ADDED}', regexp_count(x.value, '[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])'), 0) as switches))""")


def reliabilities(votes: list[tuple[tuple[int, ...], int]]) -> list[float]:
    """The probability that each combination of votes means personal data.

    ``votes`` holds the combinations and how often each one occurs. How often each labeler votes for
    and against, on personal strings and on others, is estimated in turn with the probabilities, until
    these are steady. A labeler without a vote says nothing; what no labeler votes on is hardly personal. A few votes as the labelers intend them are
    added to the counts, so that rare kinds are judged by what the labelers say.
    """
    chance = [min(max(0.3 + 0.4 * sum(v) / max(1, sum(map(abs, v))), 0.05), 0.95) for v, _ in votes]
    for _ in range(1000):
        yes, no = sum(c * k for c, (_, k) in zip(chance, votes)), sum((1 - c) * k for c, (_, k) in zip(chance, votes))
        odds = [log((yes + 1) / (no + 1))] * len(votes)
        for j in range(len(votes[0][0])):
            weight = {0: 0.0}
            for vote in (-1, 1):
                own = [(c * k, (1 - c) * k) for c, (v, k) in zip(chance, votes) if v[j] == vote]
                right, wrong = sum(x for x, _ in own) + 3 + 2 * vote, sum(x for _, x in own) + 3 - 2 * vote
                weight[vote] = log(right / (yes + 10)) - log(wrong / (no + 10))
            odds = [o + weight[v[j]] for o, (v, _) in zip(odds, votes)]
        new = [1 / (1 + exp(-min(max(o, -50), 50))) if any(v) else 0.05 for o, (v, _) in zip(odds, votes)]
        if max(abs(a - b) for a, b in zip(new, chance)) < 1e-9:
            break
        chance = new
    return chance


Model = dict[str, dict[str, dict[int, float]]]


def train_classifier(docs: DataFrame) -> Model:
    """For each kind found, the log-odds of each feature value, and of no feature under ``""``."""
    counts = (docs.select("text").withColumn("base", base_spans()).select(F.explode(_candidates()).alias("x"))
              .groupBy("x.kind", *(F.expr(_by_kind(e)).alias(f"vote_{k}") for k, e in LABELERS.items()),
                       *(F.expr(_by_kind(e)).alias(k) for k, e in FEATURES.items()))
              .count().collect())
    return {kind: _weights([r for r in counts if r["kind"] == kind]) for kind in sorted({r["kind"] for r in counts})}


def _weights(counts: list[Row]) -> dict[str, dict[int, float]]:
    """Naive Bayes over the features, with the probabilities of the votes as labels."""
    votes: dict[tuple[int, ...], int] = {}
    for row in counts:
        key = tuple(row[f"vote_{k}"] for k in LABELERS)
        votes[key] = votes.get(key, 0) + row["count"]
    chance = dict(zip(sorted(votes), reliabilities(sorted(votes.items()))))
    yes = sum(chance[tuple(r[f"vote_{k}"] for k in LABELERS)] * r["count"] for r in counts)
    total = sum(r["count"] for r in counts)
    model = {"": {0: log((yes + 1) / (total - yes + 1))}}
    for name in FEATURES:
        tally: dict[int, list[float]] = {}
        for row in counts:
            own = chance[tuple(row[f"vote_{k}"] for k in LABELERS)]
            sums = tally.setdefault(row[name], [1.0, 1.0])
            sums[0] += own * row["count"]
            sums[1] += (1 - own) * row["count"]
        model[name] = {v: log(a / (yes + 2)) - log(b / (total - yes + 2)) for v, (a, b) in tally.items()}
    return model


def _is_personal(model: Model) -> str:
    """SQL for the classifier's decision on ``x``; for a kind that it hasn't seen, most votes decide."""
    def decided(kind: str, weights: dict[str, dict[int, float]]) -> str:
        terms = [f"case {FEATURES[k][kind]} {' '.join(f'when {v} then {w!r}D' for v, w in sorted(values.items()))} else 0D end"
                 for k, values in weights.items() if k and kind in FEATURES[k]]
        return f"when '{kind}' then {weights[''][0]!r}D + {' + '.join(terms)} > 0"

    most = " + ".join(f"({_by_kind(e)})" for e in LABELERS.values())
    return f"case x.kind {' '.join(decided(k, w) for k, w in model.items())} else {most} > 0 end" if model else f"{most} > 0"


def find_spans(docs: DataFrame, model: Model) -> DataFrame:
    """Struct ``doc`` with the row as it is, its text, and arrays ``base`` and ``spans`` of start, kind and end.

    A null text counts as empty and has no spans. A secret that overlaps another added span is left out.
    """
    found = docs.select(F.struct("*").alias("doc"), F.coalesce("text", F.lit("")).alias("text")).withColumn("base", base_spans())
    found = found.withColumn("maybe", _candidates()).withColumn("added", F.expr(f"""transform(filter(maybe, x -> {_is_personal(model)}),
        x -> struct(x.start as start, x.kind as kind, x.start + length(x.value) as end))"""))
    found = found.withColumn("others", F.expr(f"filter(added, x -> x.kind != '{ADDED}')")).withColumn("added", F.expr(
        f"filter(added, x -> x.kind != '{ADDED}' or not exists(others, b -> b.start < x.end and b.end > x.start))"))
    return found.withColumn("spans", F.expr("""case when size(added) = 0 then base else array_sort(concat(base, added),
        (a, b) -> case when a.start != b.start then a.start - b.start
            else int(array_position(base, a) - array_position(base, b)) end) end""")).drop("maybe", "added", "others")


def redacted() -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans become one.

    Spans are in order. Runs of them are written apart, each with its part of the text, from where the spans before it end.
    """
    return F.expr(f"""case when size(spans) = 0 then text else transform(transform(array(transform(sequence(0, int((size(spans) - 1) div {RUN})),
            r -> slice(spans, r * {RUN} + 1, {RUN}))), runs -> struct(runs, transform(runs, g -> array_max(transform(g, x -> x.end))) as ends)),
        m -> concat(array_join(transform(transform(m.runs, (g, r) -> struct(g as spans, coalesce(array_max(slice(m.ends, 1, r)), 0) as at, m.ends[r] as end)),
            g -> transform(array(substring(text, g.at + 1, greatest(g.end - g.at, 0))), part -> aggregate(g.spans, struct(g.at as at, '' as out), (a, x) ->
                case when x.start >= a.at then struct(x.end as at, concat(a.out, substring(part, a.at - g.at + 1, x.start - a.at), '[', x.kind, ']') as out)
                else struct(greatest(a.at, x.end) as at, a.out as out) end).out)[0]), ''),
        substring(text, array_max(m.ends) + 1)))[0] end""")


def joined(spans: str) -> str:
    return f"array_join(transform({spans}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')"


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return find_spans(docs, train_classifier(docs)).select(
        "doc.doc_id", *(F.expr(f"bigint(size(filter(base, x -> x.kind = '{k}')))").alias(f"n_{k}") for k in KINDS),
        F.sha2(F.expr(joined("base")), 256).alias("base_sha256"), F.expr(joined("spans")).alias("spans"))
