"""Scalar column expressions shared by the jobs; all built-in, JVM-side."""

from cardwatch.functions.columns import (
    at_hour,
    full_name,
    is_declined,
    is_success,
    null_safe_differs,
    plain_differs,
    seconds_between,
    token_date,
    whole_minutes,
)

__all__ = [
    "at_hour",
    "full_name",
    "is_declined",
    "is_success",
    "null_safe_differs",
    "plain_differs",
    "seconds_between",
    "token_date",
    "whole_minutes",
]
