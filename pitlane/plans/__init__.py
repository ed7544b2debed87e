"""Compositions of operators into the monthly build and its reports."""

from pitlane.plans.build import FactorBuild

__all__ = ["FactorBuild"]
