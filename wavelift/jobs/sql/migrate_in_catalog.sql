FROM $migrate_wave
