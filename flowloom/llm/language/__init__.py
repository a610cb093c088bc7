"""Language identification using Kneser-Ney character models, with calibrated rejection."""
