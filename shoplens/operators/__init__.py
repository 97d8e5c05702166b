"""Parameterised DataFrame -> DataFrame operators behind the shop reports."""
