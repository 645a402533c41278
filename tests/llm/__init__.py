"""Tests for the corpus operators. All texts, chats, pages and addresses in this package are synthetic."""
