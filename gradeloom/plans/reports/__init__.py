"""Queries that render reports for stored exams."""
