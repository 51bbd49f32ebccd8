"""Readers that turn raw input (files stored one row per line, scraped pages) into typed rows.

Each reader returns the parsed rows and a rejects table of the lines it could not
use, with a reason, so that bad input is quarantined instead of silently dropped.
"""
