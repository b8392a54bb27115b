"""Queries that audit exams and measure their quality."""
