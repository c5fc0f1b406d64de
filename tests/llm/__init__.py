"""Tests for the corpus operators. All texts, chats and pages built by these tests are synthetic."""
