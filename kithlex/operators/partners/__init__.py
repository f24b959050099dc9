"""Co-occurrence counting for friend recommendations and related words.

Two members are partners if they appear in the same list, and their strength is the total weight
of the lists they share. In a network, each list is one user's friends, so the strength of two
users is their mutual friend count.

A list of d members generates d * (d - 1) pairs, which is too expensive for a hub. Only short
lists are therefore exploded into pairs (`handouts`), while long lists are queried through sorted
pools of their members (`pools`). `tally` aggregates both, and the results are exact.
"""

from kithlex.operators.partners.lists import Lists
from kithlex.operators.partners.tally import best_partners, partner_counts

__all__ = ["Lists", "best_partners", "partner_counts"]
