"""Models trained on warehouse data: dropout risk and its drivers, grades, student segments and enrollment."""
