"""Operators that turn raw text and web pages into a training corpus for language models."""
