"""Data quality audits for landing directories, load impact and the loaded star schema."""
