"""Tests for the corpus operators. All texts, chats and files used here are synthetic."""
