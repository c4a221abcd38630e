"""Spark-native retention and A/B-experiment analytics.

From a table with one row per player, the library validates and profiles the
data, derives engagement features and lifecycle stages, estimates churn with
Kaplan-Meier curves and Cox regression, assigns prioritised actions from ordered
rules, and evaluates an experiment overall and by segment, ending in a ship or
no-ship recommendation.  Every operator is a DataFrame transformation, so the
player rows never have to fit on one machine.
"""

__version__ = "0.1.0"
