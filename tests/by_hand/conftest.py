"""Test queries against hand-computed results, with a focus on edge cases.

Unless a test overrides the defaults, each line has its own carton and holds 10 units at 2 EUR each,
weighing 5 kg in total (20 EUR, 4 EUR/kg).
"""

import pytest

from tests import build
