"""Finding secrets in text, with a random forest that removes false positives.

A pattern proposes candidates: long runs of the characters that keys and tokens
are made of, and values of any length and characters that are assigned to a name
like password or token. The forest judges each candidate by its length, the kinds of
characters and how often neighbours differ in kind, the share of it that
dictionary words cover, whether it looks like a path, and the words around it.
It is trained on labelled findings.

Everything runs in the JVM: candidates and features are column expressions, and
Spark's own random forest does the learning and the scoring.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.common import read, unused
from quire.session import ensure_checkpoint_dir

LEAST_LENGTH = 16
CONTEXT = 24
SECRET_FROM = 0.5
PLACEHOLDER = "[secret]"

#: Words next to a value that say what it is.
SECRET_NAMES = r"token|secret|passw(or)?d|passwd|pwd|api.?key|access.?key|private.?key|client.?key|auth|bearer|credential"
SECRET_WORDS = rf"(?i)({SECRET_NAMES})"
HARMLESS_WORDS = r"(?i)(base64,|certificate|sha1|sha256|md5|checksum|digest|commit|uuid|guid|etag|revision|href|src|path|url|file|order|phone|card|isbn)"

#: What stands between a secret word and its value. The first parts only save time: few places follow an assignment.
ASSIGNMENT = (r"(?<=[\s:=>\"'])(?<=[:=>]\s{0,2}[\"']?)"
              rf"(?<=(?i:{SECRET_NAMES})(?:[_A-Z-]\w{{0,10}})?[\"']?\s{{0,2}}[:=]{{1,2}}>?\s{{0,2}}[\"']?)")
#: A value without quotes: up to a space, quote or angle bracket, without closing punctuation or a further assignment.
BARE = (r"(?<![\"'])(?![:=>])[.,;:&)\]}]*+[^\s\"'<>.,;:&)\]}]++"
        r"(?:[.,;:&)\]}]++(?!\w+[:=])[^\s\"'<>.,;:&)\]}]++)*+")
#: An assigned value, or a whole run of key characters, however long.
CANDIDATE = (rf"{ASSIGNMENT}(?:(?<=\")[^\"\s]++|(?<=')[^'\s]++|{BARE})"
             rf"|(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{{{LEAST_LENGTH},}}+={{0,2}}")

#: Values that stand for another one: variables, calls, placeholders, masks.
REFERENCE = r"^[$<%{*]|[(\[]|^[A-Za-z_]+(\.[A-Za-z_]+)+$|^(.)\2+$"

#: Frequent syllables and words of ordinary text; what they cover in a candidate is probably a name, not a key.
DICTIONARY = (r"(?i)(the|and|ing|ion|ent|tion|able|ther|for|with|der|die|und|sch|lich|ein|ver|heit|keit|que|les|des|ment"
              r"|eau|con|para|ado|cion|file|name|user|page|index|image|test|data|text|list|item|class|http|www|com|html)")

FEATURES = ("length", "digits", "upper", "lower", "signs", "changes", "distinct", "dictionary", "path", "all_digits",
            "hex", "other_signs", "reference", "assigned", "secret_word", "harmless_word")


def candidates(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row (doc_id, start, candidate, before, after) for each candidate; start counts characters from 0.

    Splitting at the candidates gives the text between them, and from its lengths where each one stands.
    """
    found = F.regexp_extract_all(F.col(text), F.lit(CANDIDATE), F.lit(0))
    between = F.split(F.col(text), CANDIDATE, -1)
    rows = (docs.where(F.col(text).rlike(CANDIDATE)).select("doc_id", found.alias("_found"), between.alias("_between"))
            .withColumn("_ends", F.expr("""
                aggregate(arrays_zip(_found, slice(_between, 1, size(_found))), array(0L),
                          (ends, x) -> array_append(ends, element_at(ends, -1) + length(x._found) + length(x['1'])))"""))
            )
    before = F.concat(F.coalesce(F.get("_found", F.col("_i") - 1), F.lit("")), F.element_at("_between", F.col("_i") + 1))
    return (rows.select("doc_id", "_found", "_between", "_ends", F.posexplode("_found").alias("_i", "candidate"))
            .select("doc_id",
                    (F.element_at("_ends", F.col("_i") + 2) - F.length("candidate")).alias("start"), "candidate",
                    F.right(before, F.lit(CONTEXT)).alias("before"),
                    F.substring(F.element_at("_between", F.col("_i") + 2), 1, CONTEXT).alias("after")))


def with_features(found: DataFrame) -> DataFrame:
    """Add the numbers that the forest looks at."""
    value = F.col("candidate")
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / F.length(value)
    distinct = F.aggregate(F.array(*(F.lit(chr(c)) for c in range(33, 127))), F.lit(0),
                           lambda n, c: n + F.contains(value, c).cast("int"))
    return found.withColumns({
        "length": F.length(value).cast("double"),
        "digits": share("[0-9]"), "upper": share("[A-Z]"), "lower": share("[a-z]"), "signs": share("[+/_=-]"),
        "changes": share("(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]|(?<=[a-z])[A-Z]|(?<=[A-Z])[a-z]"),
        "distinct": distinct / F.least(F.length(value), F.lit(64)),
        "dictionary": 1 - F.length(F.regexp_replace(value, DICTIONARY, "")) / F.length(value),
        "path": share("/"), "all_digits": value.rlike("^[0-9_-]+$").cast("double"),
        "hex": value.rlike("^([0-9a-f]+|[0-9A-F]+)$").cast("double"),
        "other_signs": share("[^A-Za-z0-9+/_=-]"), "reference": value.rlike(REFERENCE).cast("double"),
        "assigned": F.col("before").rlike(r"[:=]\s*[\"']?$").cast("double"),
        "secret_word": F.col("before").rlike(SECRET_WORDS).cast("double"),
        "harmless_word": F.col("before").rlike(HARMLESS_WORDS).cast("double"),
    })


def sample_findings(spark: SparkSession, rows: int = 4000) -> DataFrame:
    """Labelled findings (candidate, before, label) to start from: made-up values, none of them in use anywhere.

    Keys of several kinds stand after words that announce a secret or, more rarely, after none. Harmless values are
    checksums, numbers, identifiers, paths and long words in the places where such values usually stand.
    """
    pick = lambda *values: F.element_at(F.array(*map(F.lit, values)),
                                        (F.pmod(F.xxhash64("id", F.lit(len(values))), F.lit(len(values))) + 1).cast("int"))
    digest, encoded, long, name, word, number = map(F.col, ("digest", "encoded", "long", "name", "word", "number"))
    parts = spark.range(rows).withColumn("digest", F.sha2(F.concat(F.lit("finding"), F.col("id")), 256))
    parts = parts.withColumn("encoded", F.translate(F.base64(F.unhex(digest)), "=", ""))
    parts = parts.withColumns({
        "long": F.concat(*(F.translate(F.base64(F.unhex(F.sha2(F.concat(F.lit(f"part {k}"), F.col("id")), 256))), "=", "")
                           for k in range(24))),
        "name": F.concat(pick("the", "under", "inter", "data", "ver", "con"),
                         pick("ation", "able", "keit", "ment", "ing", "heit"),
                         pick("user", "file", "lich", "tion", "para", "eau"),
                         pick("name", "index", "ing", "ados", "ment", "ent")),
        "word": pick("summer", "dragon", "Monkey", "rosebud", "Tiger", "falcon", "coffee", "Winter", "orange", "Pepper",
                     "silver"),
        "number": F.translate(F.conv(F.substring(digest, 1, 15), 16, 10), "-", ""),
    })
    secret = pick("token = \"", "api_key: ", "secret=", "password = '", "Authorization: Bearer ", "access_key=\"",
                  "TOKEN = \"", "auth_token: ", "credential \"")
    assigned = pick("password = \"", "password=", "secret=", "db_passwd: ", "\"token\": \"", "pwd='", "api_key = ")
    kinds = [  # (label, value, what stands before it)
        (1, F.substring(digest, 1, 40), secret), (1, F.upper(F.substring(digest, 1, 40)), secret),
        (1, F.substring(digest, 1, 32), secret), (1, encoded, secret), (1, F.substring(encoded, 1, 24), secret),
        (1, F.concat(F.lit("KEY_"), F.substring(encoded, 1, 32)), pick("export ", "use ", "key \"", "is ")),
        (1, long, pick("client-key-data: ", "private_key: \"", "token=", "Authorization: Bearer ")),
        (1, F.substring(digest, 1, 10), assigned), (1, F.substring(digest, 1, 12), assigned),
        (1, F.substring(encoded, 1, 8), assigned), (1, F.substring(encoded, 1, 12), assigned),
        (1, F.concat(word, F.substring(number, 1, 3), pick("!", "", "#", "?", "$")), assigned),
        (1, F.concat(F.substring(encoded, 1, 7), pick("&", "!", "%", "@", "^", "*"), F.substring(encoded, 9, 5), pick("!", "", "?")),
         assigned),
        (1, F.substring(number, 1, 8), assigned),
        (0, F.lower(word), assigned), (0, F.substring(number, 1, 4), assigned),
        (0, pick("required", "None", "null", "true", "false", "string", "optional", "invalid", "nobody", "missing", "expired",
                 "unknown", "yes", "hidden", "the", "str", "changed"), assigned),
        (0, pick("$PASSWORD", "${DB_TOKEN}", "<your-token>", "********", "getpass()", "os.environ[\"TOKEN\"]", "config.token",
                 "self.password", "{{secret}}", "xxxxxxxx", "%(password)s", "read_key(path1)", "$1"), assigned),
        (0, F.substring(digest, 1, 40), pick("commit ", "sha1: ", "revision ", "checksum = ", "etag=\"")),
        (0, digest, pick("sha256:", "digest: ", "checksum ", "SHA256 = ")),
        (0, F.translate(F.substring(F.conv(F.substring(digest, 1, 15), 16, 10), 1, 18), "-", ""),
         pick("order ", "card ", "the number ", "phone ", "of the ", "in ")),
        (0, F.concat_ws("-", F.substring(digest, 1, 8), F.substring(digest, 9, 4), F.substring(digest, 13, 4),
                        F.substring(digest, 17, 4), F.substring(digest, 21, 12)), pick("uuid: ", "guid=", "id ")),
        (0, long, pick("certificate-data: ", "data:image/png;base64,", "src=\"", "certificate = \"")),
        (0, name, pick("the ", "und ", "secret ", "a token ", "de ", "of ")),
        (0, F.upper(name), pick("THE ", "UND ", "SECRET ", "A TOKEN ", "DE ", "OF ")),
        (0, F.concat_ws("/", F.lit(""), pick("usr", "images", "home", "data"), name, pick("index", "page", "test")),
         pick("path=\"", "src=\"", "href='", "file: ", "in ")),
    ]
    cases = F.element_at(F.array(*(F.struct(F.lit(y).alias("label"), v.alias("candidate"), b.alias("before"))
                                   for y, v, b in kinds)), (F.col("id") % len(kinds) + 1).cast("int"))
    return parts.select(F.inline(F.array(cases))).where(F.concat("before", "candidate").rlike(CANDIDATE))


def train(findings: DataFrame, trees: int = 20, depth: int = 6, seed: int = 5) -> RandomForestClassificationModel:
    """Fit the forest on a table of (candidate, before, label 0 or 1).

    The forest reads its rows in many jobs. They start from a checkpoint of the features: else each job would carry the
    long expressions behind them once more, which takes the driver over 1 GB of short-lived memory.
    """
    ensure_checkpoint_dir(findings.sparkSession)
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(with_features(findings))
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(
        rows.select("features", F.col("label").cast("double").alias("label")).checkpoint())


def scan(docs: DataFrame, model: RandomForestClassificationModel, text: str = "text") -> DataFrame:
    """Every candidate with its score and whether it counts as a secret: (doc_id, start, candidate, score, is_secret).

    Null and empty texts have no candidates. A row that stands twice in ``docs`` is scanned twice. Other columns of
    ``docs`` are not carried along.
    """
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        with_features(candidates(docs, text)))
    score: Column = vector_to_array("probability")[1]
    return (model.transform(rows).select("doc_id", "start", "candidate", score.alias("score"))
            .withColumn("is_secret", F.col("score") >= SECRET_FROM))


def redact(docs: DataFrame, model: RandomForestClassificationModel, text: str = "text") -> DataFrame:
    """``docs`` with every secret replaced by a placeholder; all other text, rows and columns stay as they are.

    Only documents with candidates are judged and joined with their secrets, by a digest of the text: rows without
    doc_id, or with the same one, meet the secrets of their own text only. The id in the key spreads copies of a text.
    A secret is replaced wherever the text holds it; a short one not within longer words or numbers.
    """
    joined, secrets = unused("_id", docs), unused("_secrets", docs)
    has = F.coalesce(F.col(text).rlike(CANDIDATE), F.lit(False))
    key = F.concat_ws(" ", F.sha2(F.col(text).cast("binary"), 256), F.col("doc_id").cast("string"))
    found = (scan(docs.where(has).select(key.alias("doc_id"), text), model, text).where("is_secret")
             .groupBy(F.col("doc_id").alias(joined)).agg(F.collect_set("candidate").alias(secrets)))
    longest_first = F.expr(f"array_sort({secrets}, (a, b) -> length(b) - length(a))")
    alone = lambda s: F.concat(F.lit(r"(?<![A-Za-z0-9])\Q"), F.replace(s, F.lit(r"\E"), F.lit(r"\E\\E\Q")),
                               F.lit(r"\E(?![A-Za-z0-9])"))
    clean = F.aggregate(longest_first, F.col(text), lambda t, s: F.when(
        F.length(s) >= LEAST_LENGTH, F.replace(t, s, F.lit(PLACEHOLDER))).otherwise(
        F.regexp_replace(t, alone(s), F.lit(PLACEHOLDER))))
    judged = (docs.where(has).join(found, key == F.col(joined), "left")
              .withColumn(text, F.coalesce(clean, F.col(text))).select(*docs.columns))
    return docs.where(~has).unionByName(judged)


def found_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate in the documents, judged by a forest trained on the sample findings."""
    return scan(read(spark, folder, "documents"), train(sample_findings(spark)))
