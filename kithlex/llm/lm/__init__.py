"""Score texts with an n-gram language model backed by a log-frequency Bloom filter."""

from kithlex.llm.lm.model import LanguageModel, fit
from kithlex.llm.lm.scoring import Smoothing, score

__all__ = ["LanguageModel", "Smoothing", "fit", "score"]
