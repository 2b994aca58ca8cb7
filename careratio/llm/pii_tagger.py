"""Skip-chain CRF tagger for names, addresses, emails, secrets and personal identifiers.

Each token has two features: the word itself, if frequent in training, and its shape. A skip edge
links each capitalised or digit-bearing token to its next mention in the same document, ignoring
case and inner punctuation. An email local part such as `given.surname` counts as a mention of its
last component. The number of edges is therefore linear in the text length.

Mentions with the same label reinforce each other, so enough repetition could turn any word into an
entity. To prevent this, a word only gets skip edges if linear-chain inference flags at least one
mention as a candidate. Spans containing the same word three times in a row are dropped.
"""

import re
import struct
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
from xxhash import xxh64_intdigest

from careratio.llm import skip_chain
from careratio.llm.pii_examples import GIVEN_NAMES, HONORIFICS, STREET_TYPES
from careratio.llm.pii_patterns import Span

# Minimum probability, summed over entity kinds, for a token to be a candidate and to be tagged.
MIN_CANDIDATE_PROBABILITY = 0.4
MIN_ENTITY_PROBABILITY = 0.7

# Tokens keep their inner punctuation, including the apostrophe in surnames like O'Neill and the
# colons in MAC and IPv6 addresses.
_TOKEN = re.compile(
    r"""[0-9A-Fa-f]{1,4}+ (?: ::?[0-9A-Fa-f]{1,4}\b ){2,}+
    | \w+ (?: [-./+]\w+ | ['’](?<=\b[DO].)[A-Z]\w+ )*+
    | [^ \t]""",
    re.VERBOSE,
)
_INNER_PUNCTUATION = re.compile(r"[-./+_:'’]")
_REPEATED_WORD = re.compile(r"\b([^\W\d]++)(?:\s+\1\b){2}")

# Shape patterns, each of which must match the entire token.
_SHAPES = re.compile(
    r"""(?P<initial>[A-Z])
    | (?P<Title>(?:Ma?c|D[aei]|L[ae])[A-Z][a-z]+)
    | (?P<dotted>[a-z]+(?:[._][a-z]+){1,2})
    | (?P<device>[0-9A-Fa-f]{1,4}(?:(?::[0-9A-Fa-f]{1,4}){5,7}|(?=.*::)(?::[0-9A-Fa-f]{0,4}){3,7}))
    | (?P<bank_account>[A-Z]{2}[0-9]{2}[0-9A-Z]{4}[0-9]{7}[0-9A-Z]{0,19})
    | (?P<bank_prefix>[A-Z]{2}[0-9]{2})
    | (?P<number>[0-9]{1,4}[A-D])""",
    re.VERBOSE,
)
_KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "ghp_",
    "gho_",
    "github_pat_",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)
_WORD_CLASSES = {
    **dict.fromkeys(GIVEN_NAMES, "<given name>"),
    **dict.fromkeys(STREET_TYPES, "<street type>"),
    **{honorific.rstrip("."): "<honorific>" for honorific in HONORIFICS},
}
_BOUNDARY_TOKENS = [""] * skip_chain.WINDOW_RADIUS
_CHAIN_ITERATIONS = 3
_MIN_EXAMPLES = 4
_TOKEN_CACHE_SIZE = 200_000

# Features computed once per distinct token. `mention` is 0 for tokens without skip edges.
_TOKEN_FEATURE_DTYPE = np.dtype([("word", "<u4"), ("shape", "<u4"), ("mention", "<u8")])


def shape(token: str) -> str:
    """Return the token's word shape class."""
    if match := _SHAPES.fullmatch(token):
        return f"<{match.lastgroup}>"
    if token.isalpha() or token.istitle() and re.sub("[-'’]", "", token).isalpha():
        if token in _WORD_CLASSES:
            return _WORD_CLASSES[token]
        return (
            "<Title>"
            if token.istitle()
            else "<UPPER>" if token.isupper() else "<lower>"
        )
    if len(token) >= 18 and token.startswith(_KEY_PREFIXES):
        return "<prefixed key>"
    if not any(map(str.isdigit, token)):
        return "<compound>" if len(token) > 1 else "<mark>" if token else "<boundary>"
    if token.isdigit():
        return "<number>" if len(token) <= 5 else "<long number>"
    if any(map(str.isalpha, token)):
        return "<mixed>" if len(token) < 20 else "<long mixed>"
    return f"<{re.sub(r'\d', '9', token)}>"


def _token_attributes(token: str) -> tuple[str, str]:
    """Return (word, shape). Specific numbers and given names are uninformative beyond shape."""
    token_shape = shape(token)
    return (
        "<other>" if token_shape in ("<number>", "<given name>") else token.lower()
    ), token_shape


class _TokenFeatureCache(dict):
    """Lazily populated cache of packed `_TOKEN_FEATURE_DTYPE` records, keyed by token."""

    def __init__(self, features: dict[str, int]):
        self.features = features
        self._plain = self._packed("<rare>", "<lower>", 0)
        self._frequent = {word: self[word] for word in features}

    def of(self, tokens: list[str]) -> np.ndarray:
        """Return the tokens' features. Rare lowercase words share one record and are not cached."""
        get_frequent = self._frequent.get
        rare_record = self._plain
        packed = [
            (
                get_frequent(token, rare_record)
                if token.islower() and token.isalpha()
                else self[token]
            )
            for token in tokens
        ]
        return np.frombuffer(b"".join(packed), _TOKEN_FEATURE_DTYPE)

    def __missing__(self, token: str) -> bytes:
        word, token_shape = _token_attributes(token)
        is_linkable = len(token) > 1 and token_shape not in ("<lower>", "<number>")
        parts = _INNER_PUNCTUATION.split(token.lower())
        mention_key = parts[-1] if token_shape == "<dotted>" else "".join(parts)
        mention_hash = xxh64_intdigest(mention_key.encode()) if is_linkable else 0
        if len(self) >= _TOKEN_CACHE_SIZE:
            self.clear()
        return self.setdefault(token, self._packed(word, token_shape, mention_hash))

    def _packed(self, word: str, token_shape: str, mention_hash: int) -> bytes:
        return struct.pack(
            "<IIQ",
            self.features.get(word, 0),
            self.features.get(token_shape, 0),
            mention_hash,
        )


class Tagger:
    """A skip-chain CRF trained on annotated texts, which must fit in one process's memory."""

    def __init__(
        self,
        examples: Iterable[tuple[str, Sequence[Span]]],
        steps: int = 80,
        decay: float = 0.05,
    ):
        texts, entities = zip(*examples)
        self.kinds = (
            None,
            *sorted({span.kind for spans in entities for span in spans}),
        )
        doc_freqs = Counter(
            feature
            for text in texts
            for feature in set(
                chain.from_iterable(map(_token_attributes, ["", *_TOKEN.findall(text)]))
            )
        )
        vocab = sorted(
            feature for feature, count in doc_freqs.items() if count >= _MIN_EXAMPLES
        )
        self._descriptions = _TokenFeatureCache(
            {name: i for i, name in enumerate(vocab, 1)}
        )

        token_features, doc_starts = self._describe(texts)
        labels = np.zeros(len(token_features), int)
        for text, spans, doc_start in zip(texts, entities, doc_starts):
            token_offsets = [token.start() for token in _TOKEN.finditer(text)]
            for span in spans:
                start, end = doc_start + np.searchsorted(
                    token_offsets, [span.start, span.end]
                )
                labels[start:end] = self.kinds.index(span.kind)
        graph = _build_graph(
            token_features, doc_starts, linked=token_features["mention"]
        )
        self.field = skip_chain.train(
            graph, labels, len(vocab) + 1, len(self.kinds), steps, decay
        )
        self._descriptions.clear()

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return each text's entity spans, merging adjacent tokens of the same kind."""
        token_features, doc_starts = self._describe(texts)
        chain_beliefs = self.field.infer(
            _build_graph(token_features, doc_starts, linked=[]), _CHAIN_ITERATIONS
        )
        is_candidate = chain_beliefs.tokens[0] <= 1 - MIN_CANDIDATE_PROBABILITY
        doc_slices = map(
            slice,
            doc_starts - len(_BOUNDARY_TOKENS),
            [*doc_starts[1:], len(token_features)],
        )
        return [
            (
                self._entities(text, token_features[doc_slice], is_candidate[doc_slice])
                if is_candidate[doc_slice].any()
                else []
            )
            for text, doc_slice in zip(texts, doc_slices)
        ]

    def _describe(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token features of the boundary-padded texts and each text's start index."""
        tokens, doc_starts = list(_BOUNDARY_TOKENS), []
        for text in texts:
            doc_starts.append(len(tokens))
            tokens += _TOKEN.findall(text) + _BOUNDARY_TOKENS
        return self._descriptions.of(tokens), np.array(doc_starts)

    def _entities(
        self, text: str, token_features: np.ndarray, is_candidate: np.ndarray
    ) -> list[Span]:
        graph = _build_graph(
            token_features,
            [len(_BOUNDARY_TOKENS)],
            linked=token_features["mention"][is_candidate],
        )
        beliefs = self.field.infer(graph).tokens[:, len(_BOUNDARY_TOKENS) :]
        labels = np.where(
            beliefs[0] <= 1 - MIN_ENTITY_PROBABILITY, 1 + beliefs[1:].argmax(axis=0), 0
        )
        spans = []
        for label, group in groupby(
            zip(labels.tolist(), _TOKEN.finditer(text)), itemgetter(0)
        ):
            if label:
                tokens = [token for _, token in group]
                spans.append(
                    Span(self.kinds[label], tokens[0].start(), tokens[-1].end())
                )
        return [
            span
            for span in spans
            if not _REPEATED_WORD.search(text, span.start, span.end)
        ]


def _build_graph(
    token_features: np.ndarray, doc_starts: Sequence[int], linked: Sequence[int]
) -> skip_chain.Graph:
    """Build the token graph, adding skip edges for the mention hashes in `linked`."""
    is_boundary = np.zeros(len(token_features), bool)
    is_boundary[
        np.subtract.outer(
            [*doc_starts, len(token_features)], range(1, len(_BOUNDARY_TOKENS) + 1)
        )
    ] = True
    positions = np.flatnonzero(
        np.isin(token_features["mention"], linked) & (token_features["mention"] > 0)
    )
    positions = positions[
        np.argsort(token_features["mention"][positions], kind="stable")
    ]
    mentions = token_features["mention"][positions]
    doc_indices = np.searchsorted(doc_starts, positions, "right")
    has_edge = (
        (mentions[1:] == mentions[:-1])
        & (doc_indices[1:] == doc_indices[:-1])
        & (np.diff(positions) > 1)
    )
    features = np.stack([token_features["word"], token_features["shape"]]).astype(
        np.intp
    )
    return skip_chain.Graph(
        features, is_boundary, positions[:-1][has_edge], positions[1:][has_edge]
    )
