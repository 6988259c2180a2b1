"""Dashboard tables computed from visits, video watches and topic labels."""
