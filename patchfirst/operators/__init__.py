"""Generic, feed-agnostic DataFrame operators that tolerate hot keys."""
