"""Graph analysis of customers linked by shared session ids."""
