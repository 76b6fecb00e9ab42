"""Text analysis configuration: the settings that determine how text is converted to lexemes."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

Phrase = tuple[str, ...]

# Bump this whenever folding, tokenization or stemming changes, so that older indexes are rejected.
ANALYZER_VERSION = 1


class ConfigMismatchError(ValueError):
    """Raised when an index was built with a different text configuration than the one requested."""


@dataclass(frozen=True)
class TextConfig:
    """Stop words and synonym rules. An index and its queries must use the same configuration.

    ``synonyms`` maps source lexemes to target lexemes. ``name`` is only a label: configurations
    with the same analysis settings have the same :attr:`identity`.
    """

    name: str = "plain"
    stop_words: frozenset[str] = frozenset()
    synonyms: Mapping[Phrase, Phrase] = field(default_factory=dict)

    @cached_property
    def identity(self) -> str:
        """A hash of the analyzer version, stop words and synonym rules."""
        payload = [
            ANALYZER_VERSION,
            sorted(self.stop_words),
            sorted(self.synonyms.items()),
        ]
        return hashlib.sha256(json.dumps(payload).encode()).hexdigest()[:16]

    def __hash__(self) -> int:
        return hash(self.identity)

    def with_synonyms(
        self, rules: Mapping[Phrase, Phrase], name: str = "synonyms"
    ) -> TextConfig:
        """Return a new configuration with the same stop words and the given synonym rules."""
        return TextConfig(name, self.stop_words, dict(rules))

    def without_synonyms(self) -> TextConfig:
        """Return a new configuration with the same stop words and no synonym rules."""
        return TextConfig(stop_words=self.stop_words)

    def to_dict(self) -> dict[str, Any]:
        """Serialize the configuration for storage with an index."""
        return {
            "name": self.name,
            "stop_words": sorted(self.stop_words),
            "synonyms": sorted(self.synonyms.items()),
        }

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> TextConfig:
        """Deserialize a configuration from the output of :meth:`to_dict`."""
        rules = {tuple(source): tuple(target) for source, target in data["synonyms"]}
        return cls(data["name"], frozenset(data["stop_words"]), rules)
