"""Randomness scoring by the likelihood ratio of two character-level Markov chains: random strings vs. identifiers.

Training counts character bigrams with a Spark aggregation. The model is a fixed lookup table of log ratios, embedded
in the scoring expression as a literal. Only built-in functions run on the executors.
"""

import json
import math
import string
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    explode,
    from_json,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    transform,
    translate,
)

from repomart.llm.expressions import in_sample, bind_once

# Character classes used in keys and identifiers. A space marks the start of a string.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "_-",
    "+/",
)
_START_STATE = " "
_CLASS_BY_CHARACTER = {
    character: char_class
    for char_class in (*_CHARACTER_CLASSES, _START_STATE)
    for character in char_class
}
_ALPHABET = "".join(_CHARACTER_CLASSES)
ALPHABET_PATTERN = "[A-Za-z0-9+/_-]"

# Markov chain states: the alphabet, the start state, and a catch-all for other characters.
_OTHER_STATE = "?"
_STATES = _ALPHABET + _START_STATE + _OTHER_STATE
_STATE_PAIRS = list(product(_STATES, repeat=2))

# Each transition probability is interpolated with a class-level estimate, so that an unseen bigram, such as one from
# another language, is not by itself treated as evidence of randomness.
_CLASS_SHARE = 0.3
_PRIOR_COUNT = 20


@dataclass(frozen=True)
class RandomnessModel:
    """Lookup table of ``log2(P(transition | random) / P(transition | ordinary))`` for each pair of states."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Return the random vs. ordinary log-likelihood ratio in bits. Out-of-alphabet bigrams contribute 0."""
        log_ratios = from_json(lit(json.dumps(self.log_ratios)), "array<double>")
        return aggregate(
            _transition_indices(token),
            lit(0.0),
            lambda acc, index: acc + log_ratios[index],
        )


def train_model(samples: DataFrame) -> RandomnessModel:
    """Fit the model on rows with non-null ``token`` and ``is_random``. If there are none, all log ratios are 0."""
    transition = explode(_transition_indices(col("token"))).alias("pair")
    transitions = samples.filter("is_random IS NOT NULL").select(
        "is_random", transition
    )
    counts = {True: {}, False: {}}
    for is_random, transition, count in (
        transitions.groupBy("is_random", "pair").count().collect()
    ):  # At most two rows per state pair.
        counts[is_random][_STATE_PAIRS[transition]] = count
    random_probs = _fit_markov_chain(counts[True])
    ordinary_probs = _fit_markov_chain(counts[False])
    return RandomnessModel(
        tuple(
            (
                round(math.log2(random_probs[p] / ordinary_probs[p]), 3)
                if p in random_probs
                else 0
            )
            for p in _STATE_PAIRS
        )
    )


def generate_training_samples(
    documents: DataFrame, sample_size: int = 300
) -> DataFrame:
    """Generate synthetic training data for a corpus without labelled keys, from about ``sample_size`` whole documents.

    Ordinary samples are concatenated words, identifiers, paths and numbered names built from the corpus's word
    trigrams. Random samples are hashes of those trigrams in common key encodings.
    """
    sample = documents.filter(in_sample(sample_size / max(documents.count(), 1)))
    phrase = explode(
        regexp_extract_all(lower("text"), lit(r"\b[a-z]+ [a-z]+ [a-z]+\b"), 0)
    )
    ordinary_exprs = (
        "replace(phrase, ' ', '')",
        "replace(phrase, ' ', '_')",
        "replace(phrase, ' ', '/')",
        "replace(initcap(phrase), ' ', '')",
        "concat('get', replace(initcap(phrase), ' ', ''))",
        "upper(replace(phrase, ' ', '_'))",
        "concat(replace(phrase, ' ', '-'), '-', crc32(phrase))",
    )
    random_exprs = (
        "md5(phrase)",
        "upper(md5(phrase))",
        "base64(unhex(md5(phrase)))",
        "translate(base64(unhex(sha1(phrase))), '+/', '-_')",
        "translate(upper(base64(unhex(md5(phrase)))), '+/', '')",
    )
    choice_template = "elt(CAST(crc32(phrase) % {} AS int) + 1, {})"
    token_exprs = [
        choice_template.format(len(exprs), ", ".join(exprs))
        for exprs in (ordinary_exprs, random_exprs)
    ]
    phrases = sample.select(phrase.alias("phrase")).distinct()
    return phrases.selectExpr(
        "stack(2, {}, false, {}, true) AS (token, is_random)".format(*token_exprs)
    )


def _transition_indices(token: Column) -> Column:
    """Return the lookup table index of each (previous state, current state) transition in the token."""
    states = concat(
        lit(_START_STATE),
        regexp_replace(token, f"(?s)(?!{ALPHABET_PATTERN}).", _OTHER_STATE),
    )
    encoded_states = translate(
        states, _STATES, "".join(chr(index + 1) for index in range(len(_STATES)))
    )
    return bind_once(
        transform(split(encoded_states, ""), lambda state: F.ascii(state) - 1),
        lambda state_ids: transform(
            F.slice(state_ids, 2, size(state_ids)),
            lambda state, i: state_ids[i] * len(_STATES) + state,
        ),
    )


def _fit_markov_chain(
    counts: Mapping[tuple[str, str], int],
) -> dict[tuple[str, str], float]:
    """Estimate transition probabilities, smoothed towards the class-level transition probabilities."""
    char_totals = Counter()
    class_totals = Counter()
    class_pair_counts = Counter()
    for (source, target), count in counts.items():
        if source in _CLASS_BY_CHARACTER and target in _ALPHABET:
            char_totals[source] += count
            class_totals[_CLASS_BY_CHARACTER[source]] += count
            class_pair_counts[
                _CLASS_BY_CHARACTER[source], _CLASS_BY_CHARACTER[target]
            ] += count

    def estimate_probability(source: str, target: str) -> float:
        source_class = _CLASS_BY_CHARACTER[source]
        target_class = _CLASS_BY_CHARACTER[target]
        class_prob = (
            (class_pair_counts[source_class, target_class] + 1)
            / (class_totals[source_class] + len(_CHARACTER_CLASSES))
            / len(target_class)
        )
        char_prob = (counts.get((source, target), 0) + _PRIOR_COUNT * class_prob) / (
            char_totals[source] + _PRIOR_COUNT
        )
        return (1 - _CLASS_SHARE) * char_prob + _CLASS_SHARE * class_prob

    return {
        (source, target): estimate_probability(source, target)
        for source in _CLASS_BY_CHARACTER
        for target in _ALPHABET
    }
