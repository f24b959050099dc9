"""What a Jaccard threshold demands of two sets, in exact integer arithmetic."""

from dataclasses import dataclass
from fractions import Fraction


@dataclass(frozen=True)
class Threshold:
    """Sets link if `denominator * intersection >= numerator * union`. Sizes may be arrays."""

    numerator: int
    denominator: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        """The threshold for a similarity above 0 and up to 1."""
        fraction = Fraction(similarity).limit_denominator(1_000_000)
        if not 0 < fraction <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")
        return cls(fraction.numerator, fraction.denominator)

    def least_overlap(self, size):
        """What a set of this size shares at least with any partner; also the smallest partner."""
        return -(-size * self.numerator // self.denominator)

    def overlap(self, size, other_size):
        """What two sets of these sizes must share."""
        return -(
            -(size + other_size) * self.numerator // (self.numerator + self.denominator)
        )

    def is_met(self, overlap, size, other_size):
        """Whether sets of these sizes link if they share this much. It also takes columns."""
        return (
            overlap * (self.numerator + self.denominator)
            >= (size + other_size) * self.numerator
        )
