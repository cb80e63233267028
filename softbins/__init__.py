"""Supervised fuzzy discretization of large labelled tables on Apache Spark."""

from softbins.fitting import fit, fit_model
from softbins.model import FuzzyModel
from softbins.operators.validation import InvalidInput, screen
from softbins.session import build_session
from softbins.settings import FitSettings
from softbins.sparse import fit_sparse
from softbins.sweeps import fit_each

__all__ = [
    "FitSettings",
    "FuzzyModel",
    "InvalidInput",
    "build_session",
    "fit",
    "fit_each",
    "fit_model",
    "fit_sparse",
    "screen",
]
