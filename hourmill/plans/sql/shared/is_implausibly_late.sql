(late_30_59 > 24 OR late_60_89 > 12 OR late_90 > 8)
