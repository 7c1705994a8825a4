"""Readers and writers for landing directories, JSON Lines, staging, data lake directories and catalog tables."""
