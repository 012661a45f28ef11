"""Labels used in the pollutant release register."""

# Release type label for air emissions.
AIR_RELEASE = "Úniky do ovzduší"

# Maps each substance column in the wide emissions table to its label in the register.
SUBSTANCES = {
    "amoniak_nh3": "Amoniak (NH3)",
    "arsen_slouceniny": "Arsen a sloučeniny (jako As)",
    "azbest": "Azbest",
    "benzen": "Benzen",
    "benzo_ghi_perylen": "Benzo(g,h,i)perylen",
    "celkovy_dusik": "Celkový dusík",
    "celkovy_fosfor": "Celkový fosfor",
    "toc": "Celkový organický uhlík (TOC) (jako celkové C nebo COD/3)",
    "dehp": "Di-(2-ethyl hexyl) ftalát (DEHP)",
    "dcm": "Dichloromethan (DCM)",
    "ethylbenzen": "Ethylbenzen",
    "fenoly": "Fenoly (jako celkové C)",
    "hf": "Fluor a anorganické sloučeniny (jako HF)",
    "fluoranthen": "Fluoranthen",
    "sf6": "Fluorid sírový (SF6)",
    "f": "Fluoridy (jako celkové F)",
    "hfc": "Fluorované uhlovodíky (HFC)",
    "formaldehyd": "Formaldehyd",
    "aox": "Halogenované organické sloučeniny (jako AOX)",
    "hcb": "Hexachlorbenzen (HCB)",
    "hcfc": "Hydrochlorofluorouhlovodíky (HCFC)",
    "hcl": "Chlor a anorganické sloučeniny (jako HCl)",
    "cl": "Chloridy (jako celkové Cl)",
    "cfc": "Chlorofluorouhlovodíky (CFC)",
    "cr": "Chrom a sloučeniny (jako Cr)",
    "cd": "Kadmium a sloučeniny (jako Cd)",
    "cn": "Kyanidy (jako celkové CN)",
    "hcn": "Kyanovodík (HCN)",
    "cu": "Měď a sloučeniny (jako Cu)",
    "ch4": "Methan (CH4)",
    "naftalen": "Naftalen",
    "nmvoc": "Nemethanové těkavé organické sloučeniny (NMVOC)",
    "nenalezeno": "Nenalezeno",
    "ni": "Nikl a sloučeniny (jako Ni)",
    "pb": "Olovo a sloučeniny (jako Pb)",
    "n2o": "Oxid dusný (N2O)",
    "co": "Oxid uhelnatý (CO)",
    "co2": "Oxid uhličitý (CO2)",
    "co2_bez_spalovani": "Oxid uhličitý (CO2) bez spalování biomasy",
    "nox_no2": "Oxidy dusíku (NOx/NO2)",
    "sox_so2": "Oxidy síry (SOx/SO2)",
    "pcdd_pcdf": "PCDD+PCDF (dioxiny+furany) (jako Teq)",
    "pfas": "Per- a polyfluorované uhlovodíky (PFAS)",
    "pfc": "Perfluorouhlovodíky (PFC)",
    "pm10": "Polétavý prach (PM10)",
    "pah": "Polycyklické aromatické uhlovodíky (PAH)",
    "pcb": "Polychlorované bifenyly (PCB)",
    "pcn": "Polychlorované naftaleny (PCN)",
    "hg": "Rtuť a sloučeniny (jako Hg)",
    "styren": "Styren",
    "per_tetrachlorethylen": "Tetrachlorethylen (PER)",
    "tcm": "Tetrachlormethan (TCM)",
    "toluen": "Toluen",
    "trichlorethylen": "Trichlorethylen",
    "trichlormethan": "Trichlormethan",
    "vinylchlorid": "Vinylchlorid",
    "xyleny": "Xyleny",
    "zn": "Zinek a sloučeniny (jako Zn)",
    "dce": "1,2-dichlorethan (DCE)",
}
