"""Generate seeded synthetic data at any scale that satisfies all declared constraints."""
