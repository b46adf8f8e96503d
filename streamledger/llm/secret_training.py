"""Train the networks that distinguish secrets from other long or mixed-character strings.

The training data is labelled findings ``before, value, after, secret``: user-provided if
available, otherwise derived from the corpus by ``label_findings``.
"""

import copy
import math
import re
import string
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    floor,
    lit,
    pmod,
    substring,
    xxhash64,
)

from streamledger.llm.arrays import sizes_to_offsets
from streamledger.llm.char_network import (
    TRAIN_BATCH_SIZE,
    LEFT,
    MIDDLE,
    RIGHT,
    CharNetwork,
    TrainingBatch,
    Window,
    encode,
    windows,
)
from streamledger.llm.corpus import (
    group_by_balanced,
    assign_fold,
    stored,
    sanitize_text,
)
from streamledger.llm.logistic import fit_logistic, sigmoid
from streamledger.llm.secret_rules import CANDIDATE, SEARCH_BYTES, search
from streamledger.llm.words import iter_text_chunks

# Words and numbers, alone or joined as in identifiers and paths.
PLAIN_PART = r"[A-Z]?[^\W\d_A-Z]++(?:[A-Z][a-z]{2,}+)*+|[^\W\d_a-z]++|[0-9]++"
PLAIN = re.compile(rf"[\W_]*+(?:(?:{PLAIN_PART})(?:[./_-]++|[\W_]*+$))++\W*+")
# The alphabets of common key formats: base32, base36, base62, and standard and URL-safe base64.
KEY_ALPHABETS = (
    string.ascii_uppercase + "234567",
    string.ascii_lowercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
)
PASSWORD_ALPHABETS = (
    string.ascii_lowercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "!#$%&*?@^",
    string.ascii_letters + string.digits + string.punctuation,
)
# Short passwords resemble many benign strings, so they are generated in typical password contexts.
PASSWORD_NAMES = (
    "pwd pw pass password passwd passphrase secret token auth credentials".split()
)
PASSWORD_PLACES = (
    ("{name}: ", ""),
    ("{name}=", ""),
    ("{name} = '", "'"),
    ('"{name}": "', '",'),
    ("{name} is ", ""),
    ("--{name} ", ""),
    ("{0}://{1}:", "@{2}"),
    ("{0}://{1}:", "@{2}.{1}/{0}"),
)
# Templates for benign strings that mix character classes, given three words and three numbers.
HARMLESS_FORMS = """
    {0}.{3}@{1}{4}.{2}.com {0}@{1}.org https://{0}.com/{1}/{5} www.{0}.net {0}_{1}.txt {0}.{1}({4}
    v{4}.{3}.{4} {3}.{3}.{4}.{3} {5}-{3}-{3} {3}:{3}:{3} ${5}.{3} {5}px {0}{4} {0}{5} {0}-{3}
    {0}'s {0}-{1} {0}! {0}? #{0} @{0} {0}[{4} {0}::{1} {0}={3} {0}</{1}
    {0}_{1} {0}.{1}.{2} {0}_{1}({2} --{0} --{0}-{1} {0}:///{1} {0},{1} {0}{1} {0}{1}{2}
""".split()
HARMLESS_PLACES = (
    *((delimiter, " ") for delimiter in (" ", ": ", "=", " is ", ", ", "\n")),
    *((" = '", "' "), ('": "', '", "'), ("`, `", "` | "), (' ("', '") ')),
)
CALIBRATION_FOLDS = 4
VARIATIONS = 1500
# Synthetic examples per training step. Each step also uses at least a quarter as many findings.
STEP_VARIATIONS = 3 * TRAIN_BATCH_SIZE
# Approximate number of findings a task holds in memory. Larger inputs use more shards.
SHARD_FINDINGS = 1 << 16
AVERAGINGS = 5
# An example's loss is flat once its probability is this close to its label.
MARGIN = 0.002
# Bin width of the logit histogram. The network's output is bounded, so there are few bins.
LOGIT_BIN = 1 / 256


class Finding(NamedTuple):
    before: str
    value: str
    after: str
    secret: bool


@dataclass(frozen=True)
class Detector:
    """A network with its linear logit calibration and the probability threshold for a secret."""

    network: CharNetwork
    slope: float
    intercept: float
    threshold: float

    def probabilities(self, candidates: list[Window]) -> np.ndarray:
        """Score each ``(before, value, after)``. A long value gets the maximum over its windows."""
        window_groups = [windows(*candidate) for candidate in candidates]
        logits = self.network.logits(
            encode([window for group in window_groups for window in group])
        )
        max_logits = np.maximum.reduceat(
            logits, sizes_to_offsets([len(group) for group in window_groups])[:-1]
        )
        return sigmoid(self.slope * max_logits + self.intercept)


@dataclass(frozen=True)
class SecretModel:
    """Detects keys by their characters, and short or punctuated passwords mostly by context."""

    keys: Detector
    passwords: Detector

    def secrets(self, candidates: list[Window]) -> Iterator[tuple[int, float]]:
        """Yield the index and probability of each candidate that meets its detector's threshold."""
        is_run = np.array(
            [bool(CANDIDATE.fullmatch(value)) for _, value, _ in candidates], bool
        )
        for detector, mask in ((self.keys, is_run), (self.passwords, ~is_run)):
            if len(indices := np.flatnonzero(mask)):
                probabilities = detector.probabilities(
                    [candidates[index] for index in indices]
                )
                is_secret = probabilities >= detector.threshold
                yield from zip(indices[is_secret], probabilities[is_secret])


def extract_context_window(text: str, start: int, end: int) -> Window:
    return text[max(0, start - LEFT) : start], text[start:end], text[end : end + RIGHT]


def label_findings(docs: DataFrame) -> DataFrame:
    """Extract labelled findings from the ``text`` column.

    Rule matches are labelled as secrets, and candidates made of plain words or numbers as benign.
    All other candidates are omitted, since those are the cases the network is meant to classify.
    """
    return docs.select(sanitize_text().alias("text")).mapInArrow(
        _label_batches, "before string, value string, after string, secret boolean"
    )


def _label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, SEARCH_BYTES):
        findings = []
        for text, matches, candidates in search(chunk["text"]):
            findings += [
                (*extract_context_window(text, start, span.end), True)
                for span, start in matches
            ]
            for start, end in candidates:
                if PLAIN.fullmatch(text[start:end]):
                    findings.append((*extract_context_window(text, start, end), False))
        if findings:
            yield pa.record_batch(dict(zip(Finding._fields, zip(*findings))))


def fit_secret_model(
    findings: DataFrame,
    *,
    max_category_weight: float = 3000,
    min_recall: float = 0.98,
    max_threshold: float = 0.95,
    steps: int = 500,
    seed: int = 0,
) -> SecretModel | None:
    """Fit the model to all distinct findings on the executors. Return None if there are none.

    Findings fall into three categories: secrets, benign long runs and other benign strings. Each
    category's total weight is capped at ``max_category_weight`` so it cannot dominate the others.
    For each detector:

    Three quarters of the values train the network. The rest calibrate its output (Platt, 1999) and
    set the threshold: ``max_threshold``, lowered as needed to reach ``min_recall`` on the held-out
    secrets. Both splits are augmented with synthetic examples, so that the network generalizes
    beyond the key formats in the input. Findings with a null value or label are ignored.
    """
    distinct_df = stored(_deduplicate_windows(findings), "findings")
    stratum_counts = (
        distinct_df.groupBy("stratum", "secret", "is_run", "held_out").count().collect()
    )
    if not stratum_counts:
        return None

    def get_category(stratum: Row) -> str:
        return "secret" if stratum.secret else "run" if stratum.is_run else "other"

    def get_weight(stratum: Row) -> float:
        size = sum(
            row["count"]
            for row in stratum_counts
            if get_category(row) == get_category(stratum)
        )
        return min(1.0, max_category_weight / size)

    def fit(
        strata: list[Row], augment_fn: Callable, random: np.random.Generator
    ) -> Detector:
        training = [row for row in strata if not row.held_out] or strata
        held_out = [row for row in strata if row.held_out] or strata
        splits = (
            _Shards(distinct_df, split, get_weight, augment_fn)
            for split in (training, held_out)
        )
        return _fit_detector(*splits, min_recall, max_threshold, steps, random)

    key_strata = [
        row for row in stratum_counts if row.secret or row.is_run
    ] or stratum_counts
    password_strata = [
        row for row in stratum_counts if not row.is_run
    ] or stratum_counts
    fit_args = (
        (key_strata, password_strata),
        (_generate_key_examples, _generate_password_examples),
        np.random.default_rng(seed).spawn(2),
    )
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(findings.sparkSession)(fit), *args)
            for args in zip(*fit_args)
        ]
    return SecretModel(*(future.result() for future in futures))


def _deduplicate_windows(findings: DataFrame) -> DataFrame:
    """Truncate findings to the input window, deduplicate, and stratify by label, form and split."""
    right_context = concat(
        substring(sanitize_text("value"), MIDDLE + 1, RIGHT), sanitize_text("after")
    )
    return (
        findings.dropna(subset=["value", "secret"])
        .select(
            F.right(sanitize_text("before"), lit(LEFT)).alias("before"),
            F.left(sanitize_text("value"), lit(MIDDLE)).alias("value"),
            F.left(right_context, lit(RIGHT)).alias("after"),
            col("secret").cast("boolean"),
        )
        .distinct()
        .withColumn("is_run", col("value").rlike(rf"\A{CANDIDATE.pattern}\z"))
        .withColumn("held_out", assign_fold(CALIBRATION_FOLDS, "value") == 0)
        .withColumn(
            "stratum", expr("4 * int(secret) + 2 * int(is_run) + int(held_out)")
        )
    )


class _Examples(NamedTuple):
    symbols: np.ndarray
    labels: np.ndarray
    weights: np.ndarray

    def take(self, indices: np.ndarray, scale: float = 1.0) -> "_Examples":
        return _Examples(
            self.symbols[indices], self.labels[indices], scale * self.weights[indices]
        )

    def joined(self, other: "_Examples") -> "_Examples":
        return _Examples(*map(np.concatenate, zip(self, other)))


class _Shards:
    """The findings of the given strata, hash-partitioned into ``count`` shards of bounded size."""

    def __init__(
        self,
        findings: DataFrame,
        strata: list[Row],
        weight_fn: Callable,
        augment_fn: Callable,
    ) -> None:
        self.count = math.ceil(sum(row["count"] for row in strata) / SHARD_FINDINGS)
        self._weights = {row.stratum: weight_fn(row) for row in strata}
        self._rows = findings.filter(col("stratum").isin(*self._weights))
        self._vary = augment_fn

    def apply(
        self,
        func: Callable,
        schema: str,
        seed: int,
        round_index: int = 0,
        num_rounds: int = 1,
    ) -> DataFrame:
        """Return the rows of ``func(findings, synthetic, random)`` for each shard in this round.

        Every shard runs in at least one of the ``num_rounds`` rounds. Synthetic examples are
        weighted so that their total across all shards equals what a single shard would have.
        """
        num_shards = self.count
        stratum_weights = self._weights
        augment_fn = self._vary
        num_rounds = min(num_rounds, num_shards)
        round_index %= num_rounds

        def process_shard(table: pa.Table) -> pa.Table:
            random = np.random.default_rng([seed, table["place"][0].as_py()])
            table = table.sort_by([(name, "ascending") for name in Finding._fields])
            *texts, labels = (table[name].to_pylist() for name in Finding._fields)
            weights = np.array(
                [stratum_weights[stratum] for stratum in table["stratum"].to_pylist()]
            )
            findings = _Examples(encode(list(zip(*texts))), np.array(labels), weights)
            generated = augment_fn(
                list(map(Finding, *texts, labels)), weights / weights.sum(), random
            )
            synthetic = _Examples(
                *_encode_examples(generated), np.full(len(generated), 1 / num_shards)
            )
            return func(findings, synthetic, random)

        shard = pmod(xxhash64(*Finding._fields), lit(num_shards))
        index_in_round = floor(shard / num_rounds).cast("int").alias("place")
        round_df = self._rows.filter(shard % num_rounds == round_index).select(
            *Finding._fields, "stratum", index_in_round
        )
        shards = group_by_balanced(
            round_df, "place", len(range(round_index, num_shards, num_rounds))
        )
        return shards.applyInArrow(process_shard, schema)


def _fit_detector(
    training: _Shards,
    held_out: _Shards,
    min_recall: float,
    max_threshold: float,
    steps: int,
    random: np.random.Generator,
) -> Detector:
    network = _train_network(training, steps, random)
    logits, labels, weights = _compute_logit_histogram(network, held_out, random)
    features = np.stack([logits, np.ones_like(logits)], axis=1)
    coefs = fit_logistic(features, labels, weights, np.array([1.0, 0.0]), 1.0)
    # Use each bin's lowest probability so that the threshold includes the entire bin.
    secret_probs = sigmoid(features @ coefs + min(0, coefs[0] * LOGIT_BIN))[labels]
    order = np.argsort(secret_probs)
    cum_weights = np.cumsum(weights[labels][order])
    recall_threshold = secret_probs[
        order[
            np.searchsorted(
                cum_weights[:-1], (1 - min_recall) * cum_weights[-1], "right"
            )
        ]
    ]
    return Detector(
        network,
        float(coefs[0]),
        float(coefs[1]),
        min(max_threshold, float(recall_threshold)),
    )


def _train_network(
    shards: _Shards, steps: int, random: np.random.Generator
) -> CharNetwork:
    """Train one replica per shard in parallel, averaging their parameters after each round."""
    network = CharNetwork(random)
    num_rounds = min(AVERAGINGS, steps)
    for round_index in range(num_rounds):
        start_step, end_step = (
            steps * round_index // num_rounds,
            steps * (round_index + 1) // num_rounds,
        )

        def train_replica(
            findings: _Examples, synthetic: _Examples, random: np.random.Generator
        ) -> pa.Table:
            replica = copy.deepcopy(network)
            replica.train(
                _iter_training_batches(
                    replica, findings, synthetic, end_step - start_step, random
                ),
                start_step,
                steps,
            )
            params = replica.as_vector().astype(float)
            return pa.table({"number": np.arange(len(params)), "weight": params})

        seed = int(random.integers(1 << 62))
        params_df = shards.apply(
            train_replica, "number bigint, weight double", seed, round_index, num_rounds
        )
        means = sorted(params_df.groupBy("number").avg("weight").collect())
        network.load(np.array([mean for _, mean in means]))
    return network


def _iter_training_batches(
    network: CharNetwork,
    findings: _Examples,
    synthetic: _Examples,
    steps: int,
    random: np.random.Generator,
) -> Iterator[TrainingBatch]:
    """Yield one batch per step, covering every finding and mixing in sampled synthetic examples."""
    total_weight = findings.weights.sum() + synthetic.weights.sum()
    num_findings = len(findings.labels)
    num_synthetic = len(synthetic.labels)
    order = np.resize(
        random.permutation(num_findings),
        max(num_findings, steps * STEP_VARIATIONS // 4),
    )
    for indices in np.array_split(order, steps):
        sampled = random.integers(num_synthetic, size=STEP_VARIATIONS)
        real = findings.take(indices, num_findings / len(indices) / total_weight)
        batch = real.joined(
            synthetic.take(sampled, num_synthetic / len(sampled) / total_weight)
        )
        yield batch.take(
            np.abs(sigmoid(network.logits(batch.symbols)) - batch.labels) > MARGIN
        )


def _compute_logit_histogram(
    network: CharNetwork, shards: _Shards, random: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Return the lower edge, label and total weight of each logit bin, over all examples."""

    def score_shard(
        findings: _Examples, synthetic: _Examples, _: np.random.Generator
    ) -> pa.Table:
        symbols, labels, weights = findings.joined(synthetic)
        bins = np.floor(network.logits(symbols) / LOGIT_BIN) * LOGIT_BIN
        return pa.table({"logit": bins, "secret": labels, "weight": weights})

    seed = int(random.integers(1 << 62))
    scored_df = shards.apply(
        score_shard, "logit double, secret boolean, weight double", seed
    )
    histogram = sorted(scored_df.groupBy("logit", "secret").sum("weight").collect())
    return tuple(map(np.array, zip(*histogram)))


def _generate_key_examples(
    findings: list[Finding], shares: np.ndarray, random: np.random.Generator
) -> list[Finding]:
    """Generate random keys and benign names in contexts sampled from the findings."""
    words = _extract_context_words(findings)
    examples = []
    for pair in random.choice(len(findings), (VARIATIONS, 2), p=shares):
        finding, other = (findings[index] for index in pair)
        examples.append(finding._replace(value=_random_key(words, random), secret=True))
        if not finding.secret:
            examples.append(finding._replace(value=_random_benign_name(words, random)))
            examples.append(
                finding._replace(value=other.value.upper(), secret=other.secret)
            )
        else:
            name = _random_benign_name(words, random)
            examples.append(Finding(other.after, name, finding.after, secret=False))
    return examples


def _generate_password_examples(
    findings: list[Finding], shares: np.ndarray, random: np.random.Generator
) -> list[Finding]:
    """Generate passwords and benign tokens in contexts sampled from the findings."""
    words = _extract_context_words(findings)
    examples = []
    for index in random.choice(len(findings), VARIATIONS, p=shares):
        finding = findings[index]
        before = finding.after if finding.secret else finding.before
        benign = Finding(
            before, _random_benign_token(words, random), finding.after, secret=False
        )
        for example in (benign, _random_negative_example(benign, words, random)):
            examples += [example, _random_password_example(example, words, random)]
    return examples


def _extract_context_words(findings: list[Finding]) -> list[str]:
    words = re.findall(
        "[a-z]+", " ".join(finding.before for finding in findings).lower()
    )
    return sorted(set(words)) or ["name"]


def _encode_examples(examples: list[Finding]) -> tuple[np.ndarray, np.ndarray]:
    labels = np.array([example.secret for example in examples])
    return encode([windows(*example[:3])[0] for example in examples]), labels


def _random_key(words: list[str], random: np.random.Generator) -> str:
    prefix = _random_choice(words, random)[:4] + _random_choice("_-", random)
    body = _random_string(
        _random_choice(KEY_ALPHABETS, random),
        _random_choice(range(20, MIDDLE + 1), random),
        random,
    )
    return prefix + body if random.random() < 0.3 else body


def _random_password_example(
    context: Finding, words: list[str], random: np.random.Generator
) -> Finding:
    """Generate random characters or a word plus a number, in a typical password context."""
    value = _random_string(
        _random_choice(PASSWORD_ALPHABETS, random),
        _random_choice(range(6, 20), random),
        random,
    )
    if random.random() < 0.25:
        word = _random_choice((str.lower, str.capitalize), random)(
            _random_choice(words, random)
        )
        value = f"{word}{random.integers(3000)}{_random_choice(['', '!', '#'], random)}"
    name = _random_choice((str.lower, str.upper, str.capitalize), random)(
        _random_choice(PASSWORD_NAMES, random)
    )
    sampled_words = [_word(words, random) for _ in range(3)]
    before, after = (
        template.format(*sampled_words, name=name)
        for template in _random_choice(PASSWORD_PLACES, random)
    )
    return Finding(context.before + before, value, after + context.after, secret=True)


def _random_negative_example(
    context: Finding, words: list[str], random: np.random.Generator
) -> Finding:
    """Generate a benign token in code-like context, so delimiters alone do not predict a secret."""
    before, after = _random_choice(HARMLESS_PLACES, random)
    left, value, right = (_random_benign_token(words, random) for _ in range(3))
    return Finding(context.before + left + before, value, after + right, secret=False)


def _random_benign_token(words: list[str], random: np.random.Generator) -> str:
    case_fn = _random_choice(
        (str.lower, str.lower, str.upper, str.capitalize, _add_acronym_prefix), random
    )
    sampled_words = [case_fn(_word(words, random)) for _ in range(3)]
    numbers = [_random_choice(range(bound), random) for bound in (256, 10, 10_000)]
    token = _random_choice(HARMLESS_FORMS, random).format(*sampled_words, *numbers)
    suffix = _random_choice(string.punctuation, random) * int(random.integers(2, 4))
    return token + suffix if random.random() < 0.2 else token


def _add_acronym_prefix(word: str) -> str:
    """Uppercase the first two letters (``IPaddress``), so mixed case does not imply a password."""
    return word[:2].upper() + word[2:]


def _word(words: list[str], random: np.random.Generator) -> str:
    """Return a corpus word, or random syllables that simulate an out-of-vocabulary word."""
    if random.random() < 0.5:
        return _random_choice(words, random)
    num_syllables = int(random.integers(1, 4))
    letter_choices = (
        "bcdfghjklmnpqrstvwxyz",
        "aeiou",
        ["", "", *"bdgklmnprst"],
    ) * num_syllables
    return "".join(_random_choice(choices, random) for choices in letter_choices)


def _random_choice(choices: Sequence, random: np.random.Generator):
    return choices[int(random.random() * len(choices))]


def _random_string(alphabet: str, length: int, random: np.random.Generator) -> str:
    return "".join(
        [alphabet[int(x * len(alphabet))] for x in random.random(length).tolist()]
    )


def _random_benign_name(words: list[str], random: np.random.Generator) -> str:
    """Join random words, and sometimes numbers, to resemble an identifier, path or heading."""
    case_fn = _random_choice((str.lower, str.upper, str.capitalize), random)
    separator = _random_choice(["", "", "_", "-", "/"], random)
    parts = []
    length = _random_choice(range(16, MIDDLE + 1), random)
    number_prob = _random_choice([0, 0, 0.2, 1] if separator else [0, 0, 0, 1], random)
    while len(separator.join(parts)) < length:
        word = case_fn(_random_choice(words, random))
        parts.append(
            str(random.integers(10_000)) if random.random() < number_prob else word
        )
    return separator.join(parts)
