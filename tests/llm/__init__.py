"""Tests for the corpus operators. All text is synthetic, including the toxic and corrupted examples."""
