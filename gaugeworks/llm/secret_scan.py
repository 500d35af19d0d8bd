"""Secret scanning: a wide pattern finds candidates, a random forest removes the false ones.

A candidate is any long unbroken run of letters and digits. Identifiers, card numbers and
long words look like that too, so a forest judges each by its length, its changes between
letters, capitals and digits, its vowels, how much of it common words cover, the path it comes from
and the word before it. It learns from findings labelled by how they were made: keys and tokens of
several formats, with and without a telling name, and the harmless values that resemble them.
Everything runs as SQL expressions within the row that holds the text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.llm.corpus import corpus_table

#: The forest learns from this many findings, and from this many common words.
TRAINING_FINDINGS, COMMON_WORDS = 20_000, 300
TREES, DEPTH, SEED = 20, 6, 7
MASK = "[SECRET]"

_VALUE = r"[A-Za-z0-9][A-Za-z0-9+/_-]{15,}+={0,2}"
_FOUND = rf"(?<![A-Za-z0-9+/_-])(?:\w++[^\w+/-]{{1,5}}+)?{_VALUE}"
_CREDENTIAL = r"(?i)(token|secret|passw|pwd|passphrase|credential|bearer|auth|api_?key|access_?key|private_?key|^key$)"
_DIGEST = r"(?i)^(commit|rev|revision|sha\d*|md5|hash|digest|checksum|integrity|etag|uuid|guid)$"
_PLACEHOLDER = r"(?i)(test|example|sample|dummy|fixture|mock|placeholder|docs?/)"
FEATURES = ("length", "digits", "capitals", "changes", "vowels", "covered", "named", "digest", "placeholder")

#: SQL for made-up values, by the format of the secret. ``hex`` holds 64 random hexadecimal digits, ``mixed``
#: about 80 random letters and digits.
_SECRETS = (
    "concat('AKIA', substr(upper(regexp_replace(mixed, '[0189]', '')), 1, 16))",
    "concat('ghp_', substr(mixed, 1, 36))",
    "concat('sk_live_', substr(mixed, 1, 24))",
    "substr(mixed, 1, 40)",
    "substr(mixed, 1, 20 + id % 12)",
)
#: Secrets only after the name of a credential; elsewhere such values are digests and row keys.
_NAMED_SECRETS = ("hex", "substr(hex, 1, 40)", "substr(hex, 1, 32)", "upper(substr(hex, 1, 40))", "substr(hex, 1, 16 + id % 10)")
#: Harmless whatever comes before them. ``prose`` holds syllables of ordinary words.
_HARMLESS = (
    "substr(translate(hex, 'abcdef', '012345'), 1, 16 + id % 5)",
    "substr(prose, 1, 16 + id % 20)",
    "upper(substr(prose, 1, 16 + id % 20))",
    "initcap(substr(prose, 1, 16 + id % 20))",
    "concat(initcap(substr(prose, 1, 7)), initcap(substr(prose, 9, 6)), initcap(substr(prose, 17, 5)), id % 10)",
    "concat(substr(prose, 1, 6), '/', substr(prose, 9, 7), '/', substr(prose, 19, 5), '-', 2000 + id % 30)",
    "concat(upper(substr(prose, 1, 6)), '_', upper(substr(prose, 9, 7)), '_', upper(substr(prose, 19, 4)), '_', id % 100)",
    "concat(2000 + id % 30, '-0', 1 + id % 9, '-1', id % 10, '-', substr(prose, 1, 9))",
)
_CREDENTIAL_NAMES = ("token", "password", "api_key", "SECRET", "auth", "access_key", "passwd", "Bearer")
_DIGEST_NAMES = ("commit", "sha256", "md5", "digest", "checksum", "uuid")
_PLAIN_NAMES = ("the", "order", "value", "id", "von", "was", "file", "les")
_SYLLABLES = ("tion", "er", "the", "an", "hen", "ment", "sch", "ung", "re", "es", "con", "la", "de", "ing", "lich", "to")

@dataclass(frozen=True)
class Forest:
    """Common words and the trees of a trained forest, each as a nested tuple or a leaf's 0 or 1."""

    words: tuple[str, ...]
    trees: tuple

    def score(self, finding: Column) -> Column:
        """The share of trees that take a finding, given as a struct of ``FEATURES``, for a secret."""

        def vote(tree: object) -> Column:
            if not isinstance(tree, tuple):
                return F.lit(float(tree))
            feature, limit, low, high = tree
            return F.when(finding[FEATURES[feature]] <= limit, vote(low)).otherwise(vote(high))

        return sum((vote(tree) for tree in self.trees), F.lit(0.0)) / max(len(self.trees), 1)


def _described(found: Column, path: Column, words: tuple[str, ...]) -> Column:
    """A candidate with its word before it, as a struct of the value, that word and ``FEATURES``."""
    value = F.regexp_extract(found, f"{_VALUE}$", 0)
    before = F.regexp_extract(found, r"^(\w+)[^\w+/-]", 1)
    size = F.length(value).cast("double")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[0-9]+", "0"), "[a-z]+", "a"), "[A-Z]+", "A")
    rest = F.regexp_replace(F.lower(value), "|".join(words) or "(?!)", "")
    return F.struct(
        value.alias("value"),
        before.alias("before"),
        size.alias("length"),
        (F.length(F.regexp_replace(value, "[^0-9]", "")) / size).alias("digits"),
        (F.length(F.regexp_replace(value, "[^A-Z]", "")) / size).alias("capitals"),
        (F.length(kinds) / size).alias("changes"),
        (F.length(F.regexp_replace(value, "(?i)[^aeiou]", "")) / size).alias("vowels"),
        (1 - F.length(rest) / size).alias("covered"),
        before.rlike(_CREDENTIAL).cast("double").alias("named"),
        before.rlike(_DIGEST).cast("double").alias("digest"),
        F.coalesce(path, F.lit("")).rlike(_PLACEHOLDER).cast("double").alias("placeholder"),
    )


def _candidates(text: Column, path: Column, words: tuple[str, ...]) -> Column:
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_FOUND), F.lit(0))
    return F.transform(found, lambda x: _described(x, path, words))


def findings_in(labelled: DataFrame, words: tuple[str, ...], text: str = "text", path: str = "path") -> DataFrame:
    """Training rows from labelled texts: ``FEATURES`` and ``label`` (1 for a secret, else 0) of each text's candidates."""
    each = labelled.select("label", F.explode(_candidates(F.col(text), F.col(path), words)).alias("finding"))
    return each.select(*[f"finding.{name}" for name in FEATURES], F.col("label").cast("double").alias("label"))


def labelled_examples(spark: SparkSession, rows: int = TRAINING_FINDINGS) -> DataFrame:
    """``rows`` made-up texts with one candidate each: ``id``, ``text``, ``path`` and ``label``, the same on every call.

    The label follows from how the value was made. Nothing under a placeholder's path is a secret, nor
    is anything that is called a digest.
    """

    def one_of(choices: tuple[str, ...], salt: int) -> str:
        return f"element_at(array({', '.join(choices)}), cast(1 + pmod(xxhash64(id, {salt}), {len(choices)}) as int))"

    def quoted(names: tuple[str, ...]) -> tuple[str, ...]:
        return tuple(f"'{name}'" for name in names)

    random = spark.range(rows).selectExpr("id", "sha2(concat('a', id), 256) AS hex", "sha2(concat('b', id), 256) AS more")
    made = random.selectExpr(
        "id", "hex",
        "regexp_replace(concat(base64(unhex(hex)), base64(unhex(more))), '[^A-Za-z0-9]', '') AS mixed",
        f"concat_ws('', transform(sequence(1, 24), n -> element_at(array({', '.join(quoted(_SYLLABLES))}), "
        f"cast(1 + pmod(xxhash64(id, n), {len(_SYLLABLES)}) as int)))) AS prose",
        "pmod(xxhash64(id, 1), 100) AS kind", "pmod(xxhash64(id, 2), 100) AS neighbour",
        "if(pmod(xxhash64(id, 3), 20) = 0, 'docs/example', 'app') AS path",
    ).selectExpr(
        "*",
        f"CASE WHEN kind < 30 THEN {one_of(_SECRETS, 4)} WHEN kind < 60 THEN {one_of(_NAMED_SECRETS, 5)} ELSE {one_of(_HARMLESS, 6)} END AS value",
        f"CASE WHEN neighbour < 45 THEN {one_of(quoted(_CREDENTIAL_NAMES), 7)} "
        f"WHEN neighbour < 60 THEN {one_of(quoted(_DIGEST_NAMES), 8)} ELSE {one_of(quoted(_PLAIN_NAMES), 9)} END AS name",
    )
    secret = "path = 'app' AND (kind < 30 AND NOT neighbour BETWEEN 45 AND 59 OR kind BETWEEN 30 AND 59 AND neighbour < 45)"
    return made.selectExpr("id", "concat(name, ' = ', value) AS text", "path", f"int({secret}) AS label")


def common_words(docs: DataFrame, text: str = "text", most: int = COMMON_WORDS) -> tuple[str, ...]:
    """The most frequent words of three or more ASCII letters, longest first."""
    each = docs.select(F.explode(F.regexp_extract_all(F.lower(text), F.lit(r"\b[a-z]{3,12}\b"), F.lit(0))).alias("word"))
    rows = each.groupBy("word").count().orderBy(F.desc("count"), "word").limit(most).collect()
    return tuple(sorted((row["word"] for row in rows), key=lambda w: (-len(w), w)))


def _read_tree(lines: list[str]) -> object:
    """One tree from its printed form; consumes the lines that belong to it."""
    line = lines.pop(0).strip()
    if line.startswith("Predict:"):
        return int(float(line.split()[1]))
    feature, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = _read_tree(lines)
    lines.pop(0)  # the matching Else
    return int(feature), float(limit), low, _read_tree(lines)


def train(findings: DataFrame, words: tuple[str, ...] = ()) -> Forest:
    """Grow a forest from labelled findings (``FEATURES``, ``label`` 0 or 1).

    With findings of one kind only, every candidate is taken for that kind; with none, for harmless.
    """
    kinds = [row["label"] for row in findings.select("label").distinct().collect()]
    if len(kinds) < 2:
        return Forest(words, (int(max(kinds, default=0)),))
    # In one fixed order, so that the forest's random draws are the same each time.
    ordered = findings.select(*FEATURES, "label").coalesce(1).sortWithinPartitions(*FEATURES, "label")
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(ordered)
    printed = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED).fit(rows).toDebugString
    trees = re.split(r"\n\s*Tree \d+ \(weight [^)]*\):\n", printed)[1:]
    return Forest(words, tuple(_read_tree(tree.splitlines()) for tree in trees))


def learn(docs: DataFrame) -> Forest:
    """Train on the labelled examples, with the common words of all documents as the dictionary."""
    words = common_words(docs)
    return train(findings_in(labelled_examples(docs.sparkSession), words).checkpoint(), words)


def with_secrets(df: DataFrame, forest: Forest, text: str = "text", path: str = "source", out: str = "secrets") -> DataFrame:
    """Add ``out``: an array of the secrets in the whole text, in order, as (value, before, score).

    ``score`` is the share of trees that agree, over one half; ``before`` is the word before the
    value. A null text has none. An existing column ``out`` is replaced.
    """
    judged = F.transform(
        _candidates(F.col(text), F.col(path), forest.words),
        lambda x: F.struct(x.value.alias("value"), x.before.alias("before"), forest.score(x).alias("score")),
    )
    return df.withColumn(out, F.filter(judged, lambda x: x.score > 0.5))


def masked(text: Column, secrets: Column) -> Column:
    """The text with every secret replaced by ``MASK``."""
    return F.aggregate(secrets, text, lambda kept, secret: F.replace(kept, secret.value, F.lit(MASK)))


def masked_documents(docs: DataFrame) -> DataFrame:
    """All documents, with their secrets masked; other columns are unchanged but for ``n_chars``."""
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_document"), "text", "source")
    text = F.when(F.size("secrets") > 0, masked(F.col("text"), F.col("secrets"))).otherwise(F.col("text"))
    clean = with_secrets(packed, learn(docs)).withColumn("text", text)
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return clean.select(*[changed.get(c, F.col(f"_document.`{c}`")).alias(c) for c in docs.columns])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every secret in the documents: where its value first stands (from 1), its digest, neighbour and score."""
    documents = corpus_table(spark, folder, "documents")
    found = with_secrets(documents.select("doc_id", "text", "source"), learn(documents)).where(F.size("secrets") > 0)
    each = found.select("doc_id", "text", F.posexplode("secrets").alias("nth", "secret"))
    return each.select(
        "doc_id",
        "nth",
        F.expr("position(secret.value, text)").cast("long").alias("start"),
        F.length("secret.value").cast("long").alias("length"),
        F.sha2("secret.value", 256).alias("value_sha256"),
        F.col("secret.before").alias("word_before"),
        F.col("secret.score").alias("score"),
    )
